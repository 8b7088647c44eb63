WITH placed AS (
    SELECT *,
        floor(epoch_us(received_at) / 5000000)::BIGINT * 5 + unnest(generate_series(5, 15, 5))
            AS window_end_s
    FROM $readings
)
SELECT sensor_id, window_end_s, count(*) AS readings,
    if(bool_or(isnan(temperature)), 'NaN'::DOUBLE, min(temperature)) AS min_temperature
FROM placed
GROUP BY ALL
