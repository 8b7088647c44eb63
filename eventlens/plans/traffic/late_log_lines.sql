WITH placed AS (
    SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 60, 5)) AS window_end_s
    FROM $lagged_requests
)
SELECT seq, url, epoch_s, lag_s AS behind_s, count(*)::INTEGER AS windows_missed
FROM placed
WHERE window_end_s <= latest_s - 60
GROUP BY ALL
