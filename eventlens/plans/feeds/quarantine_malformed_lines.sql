SELECT * FROM (
    SELECT 'behavior_lines' AS feed, seq, line, reason FROM $checked_shop_lines
    UNION ALL SELECT 'access_log_lines', seq, line, reason FROM $checked_log_lines
    UNION ALL SELECT 'sensor_lines', seq, line, reason FROM $checked_sensor_lines
)
WHERE reason IS NOT NULL
