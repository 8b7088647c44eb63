SELECT seq, sensor_id, epoch_s, temperature, lag(epoch_s) OVER sensor AS previous_s,
    lag(temperature) OVER sensor AS previous_temperature
FROM $readings
WHERE isfinite(temperature)
WINDOW sensor AS (PARTITION BY sensor_id ORDER BY epoch_s, seq)
QUALIFY epoch_s - previous_s < 15 AND abs(temperature - previous_temperature) > 10
