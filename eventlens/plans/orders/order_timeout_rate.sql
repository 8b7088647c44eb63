WITH placed AS (
    SELECT status,
        floor(create_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300))
            AS window_end_s
    FROM $order_payment_relaxed
)
SELECT window_end_s, count(*) AS created, count(*) FILTER (status = 'timeout') AS timed_out,
    timed_out / created AS timeout_rate
FROM placed
GROUP BY window_end_s
