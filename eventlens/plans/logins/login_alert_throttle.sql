WITH RECURSIVE alerts AS $login_alerts, successors AS (
    SELECT DISTINCT user_id, epoch_s, min(epoch_s) OVER (
        PARTITION BY user_id ORDER BY epoch_s RANGE BETWEEN 60 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_s
    FROM alerts
), sent AS (
    SELECT user_id, min(epoch_s) AS alert_s FROM alerts GROUP BY user_id
    UNION ALL
    SELECT sent.user_id, next_s
    FROM sent JOIN successors ON successors.user_id = sent.user_id AND epoch_s = alert_s
    WHERE next_s IS NOT NULL
)
SELECT first(seq ORDER BY epoch_s, seq) AS alert_seq, sent.user_id, alert_s,
    count(*) - 1 AS held_back
FROM alerts ASOF JOIN sent ON alerts.user_id = sent.user_id AND epoch_s >= alert_s
GROUP BY sent.user_id, alert_s
