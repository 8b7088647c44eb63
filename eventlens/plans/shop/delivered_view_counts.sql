-- The views per item and window in the raw shop lines.
WITH placed AS (
    SELECT item_id,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM $shop_events
    WHERE behavior = 'pv'
)
SELECT item_id, window_end_s, count(*) AS views FROM placed GROUP BY ALL
