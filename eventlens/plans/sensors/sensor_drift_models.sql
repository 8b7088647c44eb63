WITH aged AS (
    SELECT *, epoch_s - max(epoch_s) OVER (PARTITION BY sensor_id) AS since_last_s
    FROM $readings
    WHERE isfinite(temperature)
), fitted AS (
    SELECT sensor_id, count(*) AS readings, max(epoch_s) AS last_s,
        3600 * regr_slope(temperature, since_last_s) AS drift,
        regr_intercept(temperature, since_last_s) AS level
    FROM aged
    GROUP BY sensor_id
    HAVING count(DISTINCT epoch_s) >= 2
)
SELECT sensor_id, readings, last_s, if(abs(drift) <= 1e-9, 0, drift) AS drift_per_hour,
    if(abs(level) <= 1e-9, 0, level) AS fitted_temperature
FROM fitted
