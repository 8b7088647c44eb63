WITH marked AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER client >= 900, true) AS starts
    FROM $requests
    WINDOW client AS (PARTITION BY ip ORDER BY epoch_s, seq)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY ip ORDER BY epoch_s, seq) AS visit FROM marked
)
SELECT ip, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS requests,
    first(url ORDER BY epoch_s, seq) AS entry_url, last(url ORDER BY epoch_s, seq) AS exit_url
FROM numbered
GROUP BY ip, visit
