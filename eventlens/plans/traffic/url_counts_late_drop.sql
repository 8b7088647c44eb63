WITH placed AS (
    SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 60, 5)) AS window_end_s
    FROM $lagged_requests
)
SELECT url, window_end_s, count(*) AS requests
FROM placed
WHERE latest_s IS NULL OR window_end_s > latest_s - 60
GROUP BY ALL
