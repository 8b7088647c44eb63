-- Each record of the text topic, once, with its value decoded as UTF-8. The value's hex digits are
-- cut into the longest pieces that could begin a character; one that is not whole becomes U+FFFD.
WITH cut AS (
    SELECT DISTINCT partition_no, record_offset, record_ts, regexp_extract_all(
        hex(record_value),
        '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..'
    ) AS pieces
    FROM topic_records
    WHERE topic = 'text_feed'
)
SELECT partition_no, record_offset, record_ts, decode(unhex(array_to_string(
    [
        if(regexp_full_match(piece, '[0-7].|[CD].{3}|E.{5}|F.{7}'), piece, 'EFBFBD')
        FOR piece IN pieces
    ],
    ''
))) AS line
FROM cut
