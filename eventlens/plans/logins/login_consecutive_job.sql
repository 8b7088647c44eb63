SELECT seq, user_id, lag(epoch_s) OVER arrival AS first_fail_s, epoch_s AS last_fail_s,
    'login failed ... in 2 seconds' AS message
FROM $logins
WINDOW arrival AS (PARTITION BY user_id ORDER BY seq)
QUALIFY failed AND lag(failed) OVER arrival AND last_fail_s < first_fail_s + 2
