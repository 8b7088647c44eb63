WITH placed AS (
    SELECT event_type, if(isfinite(value), value, NULL) AS finite,
        floor(epoch_us(ts) / 300000000)::BIGINT * 300 + unnest(generate_series(300, 3600, 300))
            AS window_end_s
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT event_type, window_end_s, count(*) AS event_count, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value
FROM placed
GROUP BY ALL
