SELECT seq AS success_seq, user_id, ip, lag(epoch_s, 3) OVER account AS first_fail_s,
    epoch_s AS success_s, coalesce(ip, '') <> '' AND row_number() OVER alike > 1 AS known_ip
FROM $logins
WINDOW account AS (PARTITION BY user_id ORDER BY epoch_s, seq),
    alike AS (PARTITION BY user_id, ip, event_type ORDER BY epoch_s, seq)
QUALIFY event_type = 'success' AND success_s - first_fail_s < 60
    AND lag(failed, 1) OVER account AND lag(failed, 2) OVER account AND lag(failed, 3) OVER account
