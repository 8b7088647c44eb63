WITH counts AS (
    SELECT floor(epoch_s / 3600)::BIGINT * 3600 + 3600 AS hour_end_s, category_id, item_id,
        count(*) AS views
    FROM $stored_views
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_end_s, category_id,
    row_number() OVER (category ORDER BY views DESC, item_id)::INTEGER AS rank_no,
    item_id, views, sum(views) OVER category::BIGINT AS category_views
FROM counts
WINDOW category AS (PARTITION BY hour_end_s, category_id)
QUALIFY rank_no <= 5
