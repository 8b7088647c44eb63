WITH marked AS (
    SELECT *,
        (failed AND lag(failed) OVER account AND epoch_s - lag(epoch_s) OVER account < 2)
            IS NOT TRUE AS starts
    FROM $logins
    WINDOW account AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS run FROM marked
)
SELECT first(seq ORDER BY epoch_s, seq) AS first_seq, user_id, min(epoch_s) AS first_fail_s,
    max(epoch_s) AS last_fail_s, count(*) AS failures,
    count(DISTINCT ip) FILTER (ip <> '') AS distinct_ips
FROM numbered
GROUP BY user_id, run
HAVING failures >= 2
