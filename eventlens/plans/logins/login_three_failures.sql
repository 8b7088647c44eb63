SELECT lag(seq, 2) OVER account AS first_seq, seq AS last_seq, user_id,
    lag(epoch_s, 2) OVER account AS first_fail_s, epoch_s AS last_fail_s
FROM $logins
WINDOW account AS (PARTITION BY user_id ORDER BY epoch_s, seq)
QUALIFY failed AND lag(failed) OVER account AND lag(failed, 2) OVER account
    AND last_fail_s - first_fail_s < 2
