SELECT word, count(*) AS occurrences FROM $tokens GROUP BY word
