-- The true numbers that approx_unique_viewers estimates.
WITH placed AS (
    SELECT category_id, user_id,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM user_behavior
    WHERE behavior = 'pv'
        AND user_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT category_id, window_end_s, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM placed
GROUP BY ALL
