-- The well-formed shop lines.
SELECT * EXCLUDE (reason) FROM $checked_shop_lines WHERE reason IS NULL
