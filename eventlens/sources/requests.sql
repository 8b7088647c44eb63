-- The well-formed access-log lines.
SELECT * EXCLUDE (reason) FROM $checked_log_lines WHERE reason IS NULL
