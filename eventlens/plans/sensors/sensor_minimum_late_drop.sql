WITH marked AS (
    SELECT *, max(epoch_s) OVER earlier - 1 AS mark_s
    FROM $readings
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), placed AS (
    SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 15, 5)) AS window_end_s
    FROM marked
)
SELECT sensor_id, window_end_s, count(*) AS readings,
    if(bool_or(isnan(temperature)), 'NaN'::DOUBLE, min(temperature)) AS min_temperature
FROM placed
WHERE mark_s IS NULL OR window_end_s > mark_s
GROUP BY ALL
