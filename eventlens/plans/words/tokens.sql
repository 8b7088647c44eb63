-- Each token of the text feed, with its place in the line.
WITH split AS (
    SELECT seq, string_split(regexp_replace(line, ' +\z', ''), ' ') AS words
    FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
)
SELECT seq, generate_subscripts(words, 1)::INTEGER AS token_no, unnest(words) AS word FROM split
