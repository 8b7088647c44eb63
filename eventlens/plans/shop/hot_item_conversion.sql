WITH placed AS (
    SELECT item_id, behavior,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM user_behavior
    WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
    SELECT item_id, window_end_s, count(*) FILTER (behavior = 'pv') AS views,
        count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'buy') AS buys
    FROM placed
    GROUP BY ALL
)
SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY views DESC, item_id)::INTEGER AS rank_no,
    item_id, views, carts, buys,
    CASE WHEN buys > 0
        THEN row_number() OVER (PARTITION BY window_end_s ORDER BY buys DESC, item_id)::INTEGER
    END AS buy_rank
FROM counts
QUALIFY rank_no <= 5 AND views > 0
