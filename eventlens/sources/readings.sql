-- The well-formed sensor lines.
SELECT * EXCLUDE (reason) FROM $checked_sensor_lines WHERE reason IS NULL
