WITH alerts AS (
    SELECT ip, epoch_s AS alert_s, max_by(user_id, seq) AS user_id
    FROM $login_alerts
    WHERE ip <> ''
    GROUP BY ip, epoch_s
)
SELECT seq AS request_seq, request.ip, url, epoch_s AS request_s, alert_s, user_id
FROM $requests AS request
ASOF JOIN alerts ON request.ip = alerts.ip AND epoch_s >= alert_s
WHERE epoch_s < alert_s + 900
