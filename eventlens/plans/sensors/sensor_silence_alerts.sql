WITH heard AS (SELECT DISTINCT sensor_id, epoch_s FROM $readings)
SELECT sensor_id, epoch_s AS last_seen_s, epoch_s + 60 AS alert_s,
    lead(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS resumed_s
FROM heard
QUALIFY coalesce(resumed_s, max(epoch_s) OVER ()) >= alert_s
