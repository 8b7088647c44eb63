WITH placed AS (
    SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 15, 5)) AS window_end_s
    FROM $readings
    WHERE isfinite(temperature)
)
SELECT window_end_s, row_number() OVER coldest::INTEGER AS rank_no, sensor_id, min_temperature
FROM (SELECT sensor_id, window_end_s, min(temperature) AS min_temperature FROM placed GROUP BY ALL)
WINDOW coldest AS (PARTITION BY window_end_s ORDER BY min_temperature, sensor_id)
QUALIFY rank_no <= 5
