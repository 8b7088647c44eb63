WITH flooded AS (
    SELECT ip, window_end_s, count(*) AS held FROM $windowed_requests GROUP BY ALL HAVING held >= 30
), marked AS (
    SELECT *, lag(window_end_s) OVER client IS DISTINCT FROM window_end_s - 5 AS starts
    FROM flooded
    WINDOW client AS (PARTITION BY ip ORDER BY window_end_s)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY ip ORDER BY window_end_s) AS episode FROM marked
), episodes AS (
    SELECT ip, min(window_end_s) AS first_end_s, max(window_end_s) AS last_end_s,
        max(held) AS peak_requests
    FROM numbered
    GROUP BY ip, episode
)
SELECT episodes.*, count(*) AS requests
FROM episodes JOIN $requests USING (ip)
WHERE epoch_s >= first_end_s - 60 AND epoch_s < last_end_s
GROUP BY ALL
