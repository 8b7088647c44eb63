WITH timed AS (
    SELECT 'behavior_lines' AS feed, 0 AS allowed_s, seq, epoch_s FROM $shop_events
    UNION ALL SELECT 'access_log_lines', 60, seq, epoch_s FROM $requests
    UNION ALL SELECT 'sensor_lines', 1, seq, epoch_s FROM $readings
    UNION ALL SELECT 'login_events', 0, seq, epoch_s FROM login_events WHERE epoch_s IS NOT NULL
    UNION ALL SELECT 'order_events', 0, seq, epoch_s FROM order_events WHERE epoch_s IS NOT NULL
), lagged AS (
    SELECT *, max(epoch_s) OVER (PARTITION BY feed ORDER BY seq) - epoch_s AS lag_s FROM timed
)
SELECT feed, allowed_s, count(*) AS timed_rows, count(*) FILTER (lag_s > 0) AS out_of_order,
    count(*) FILTER (lag_s > allowed_s) AS beyond_allowed, max(lag_s) AS max_lag_s
FROM lagged
GROUP BY feed, allowed_s
