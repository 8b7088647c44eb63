-- The failures that follow their user's previous failure directly and within two seconds.
SELECT *, lag(seq) OVER account AS previous_seq, lag(epoch_s) OVER account AS previous_s
FROM $logins
WINDOW account AS (PARTITION BY user_id ORDER BY epoch_s, seq)
QUALIFY failed AND lag(failed) OVER account AND epoch_s - previous_s < 2
