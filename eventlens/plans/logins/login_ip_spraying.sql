WITH placed AS (
    SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 60, 5)) AS window_end_s
    FROM $logins
    WHERE failed AND ip <> ''
)
SELECT ip, window_end_s, count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM placed
GROUP BY ALL
HAVING accounts >= 5
