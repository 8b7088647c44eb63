-- Keys are decoded in the way that text_records.sql decodes values.
WITH records AS (
    SELECT DISTINCT partition_no, record_offset, record_key, epoch_us(record_ts) AS time_us
    FROM topic_records
    WHERE topic = 'text_feed' AND record_key IS NOT NULL AND record_ts IS NOT NULL
), followed AS (
    SELECT partition_no, record_offset,
        regexp_extract_all(
            hex(record_key),
            '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
                || '|..'
        ) AS pieces,
        lag(record_offset) OVER by_key AS previous_offset,
        time_us - lag(time_us) OVER by_key AS gap_us
    FROM records
    WINDOW by_key AS (PARTITION BY partition_no, record_key ORDER BY record_offset)
)
SELECT partition_no, record_offset, decode(unhex(array_to_string(
    [
        if(regexp_full_match(piece, '[0-7].|[CD].{3}|E.{5}|F.{7}'), piece, 'EFBFBD')
        FOR piece IN pieces
    ],
    ''
))) AS key_text, previous_offset, gap_us, gap_us < 2000000 AS warns
FROM followed
WHERE previous_offset IS NOT NULL
