WITH words AS (
    SELECT unnest(string_split(regexp_replace(line, ' +\z', ''), ' ')) AS word
    FROM $text_records
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT word, count(*) AS occurrences FROM words GROUP BY word
