-- Every raw access-log line with its typed fields, and the reason if it is malformed.
WITH split AS (
    SELECT seq, line, string_split(regexp_replace(line, ' +\z', ''), ' ') AS tokens,
        try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log_lines
)
SELECT seq, line, tokens[1] AS ip, tokens[3] AS user_name, epoch(moment)::BIGINT AS epoch_s,
    tokens[6] AS http_method, tokens[7] AS url,
    CASE
        WHEN len(tokens) < 7 THEN 'too_few_fields'
        WHEN epoch_s IS NULL OR epoch_s NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
        WHEN strftime(moment, '%d/%m/%Y:%H:%M:%S') <> tokens[4] THEN 'bad_time'
    END AS reason
FROM split
