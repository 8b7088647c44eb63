WITH purchases AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy')
SELECT buy.seq AS buy_seq, buy.user_id, buy.item_id, buy.epoch_s AS buy_s,
    max(alert.epoch_s) AS last_alert_s, count(*) AS alerts
FROM purchases AS buy
JOIN $login_alerts AS alert
    ON alert.user_id = buy.user_id AND buy.epoch_s - alert.epoch_s BETWEEN 0 AND 3599
GROUP BY ALL
