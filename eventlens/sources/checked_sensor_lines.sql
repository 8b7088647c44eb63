-- Every raw sensor line with its typed fields, and the reason if it is malformed.
WITH split AS (
    SELECT seq, received_at, line, string_split(rtrim(line, ','), ',') AS parts,
        [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR part IN parts] AS fields
    FROM sensor_lines
)
SELECT seq, received_at, line, fields[1] AS sensor_id,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
        THEN try_cast(fields[2] AS BIGINT)
    END AS epoch_s,
    CASE WHEN fields[3] IN ('NaN', 'Infinity', '-Infinity')
        OR regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(fields[3] AS DOUBLE)
    END AS temperature,
    CASE
        WHEN len(parts) < 3 THEN 'too_few_fields'
        WHEN epoch_s IS NULL OR epoch_s NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
        WHEN temperature IS NULL THEN 'bad_number'
    END AS reason
FROM split
