-- Every raw shop line with its typed fields, and the reason if it is malformed.
WITH split AS (
    SELECT seq, line, string_split(rtrim(line, ','), ',') AS parts,
        [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') FOR part IN parts] AS fields,
        [if(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL) FOR field IN fields] AS integers
    FROM behavior_lines
)
SELECT seq, line,
    try_cast(integers[1] AS BIGINT) AS user_id,
    try_cast(integers[2] AS BIGINT) AS item_id,
    try_cast(integers[3] AS INTEGER) AS category_id,
    fields[4] AS behavior,
    try_cast(integers[5] AS BIGINT) AS epoch_s,
    CASE
        WHEN len(parts) < 5 THEN 'too_few_fields'
        WHEN epoch_s IS NULL OR epoch_s NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
        WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_number'
    END AS reason
FROM split
