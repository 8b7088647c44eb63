WITH words AS (
    SELECT epoch_us(record_ts) / 1000000 AS epoch_s, unnest(string_split(line, ' ')) AS word
    FROM $text_records
), placed AS (
    SELECT word,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM words
    WHERE word <> '' AND epoch_s IS NOT NULL
)
SELECT window_end_s, row_number() OVER hottest::INTEGER AS rank_no, word, occurrences
FROM (SELECT word, window_end_s, count(*) AS occurrences FROM placed GROUP BY ALL)
WINDOW hottest AS (PARTITION BY window_end_s ORDER BY occurrences DESC, word)
QUALIFY rank_no <= 5
