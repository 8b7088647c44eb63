-- A check finds the failures since the buffer was last emptied, by a check or by another event.
WITH timeline AS (
    SELECT user_id, epoch_s, false AS is_check, seq, failed FROM $logins
    UNION ALL
    SELECT user_id, epoch_s + 2, true, seq, false FROM $logins WHERE failed
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY user_id ORDER BY epoch_s, is_check, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS buffer
    FROM timeline
)
SELECT user_id, min(epoch_s) FILTER (failed) AS first_fail_s,
    max(epoch_s) FILTER (failed) AS last_fail_s, count(*) FILTER (failed) AS failures,
    'login failed ... in 2 seconds for ' || failures || 'times' AS message
FROM numbered
GROUP BY user_id, buffer
HAVING bool_or(is_check) AND failures >= 2
