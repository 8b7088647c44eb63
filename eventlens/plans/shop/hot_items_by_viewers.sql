WITH placed AS (
    SELECT item_id, user_id,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM $stored_views
    WHERE user_id IS NOT NULL
)
SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY viewers DESC, item_id)::INTEGER
        AS rank_no,
    item_id, viewers
FROM (SELECT item_id, window_end_s, count(DISTINCT user_id) AS viewers FROM placed GROUP BY ALL)
QUALIFY rank_no <= 5
