SELECT previous_seq AS first_seq, seq AS last_seq, user_id, previous_s AS first_fail_s,
    epoch_s AS last_fail_s, 'login failed ... in 2 seconds' AS message
FROM $login_alerts
