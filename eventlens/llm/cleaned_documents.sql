-- Each document without the lines that three or more sources carry outside copies.
WITH split AS (
    SELECT doc_id, source, digest, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place,
        ' ' || chr(9) || chr(13) AS padding
    FROM (SELECT doc_id, source, text, md5(text) AS digest FROM documents)
), lines AS (
    SELECT *, trim(line, padding) AS content, trim(left(content, 24), padding) AS opening
    FROM split
), common_openings AS (
    SELECT opening FROM lines WHERE opening != '' GROUP BY opening
    HAVING count(DISTINCT source) >= 3
), distinct_texts AS (
    SELECT digest, place, line, content, opening, min(source) AS source FROM lines GROUP BY ALL
), copies AS (
    SELECT digest FROM distinct_texts GROUP BY digest
    HAVING 2 * sum(length(line)) FILTER (opening IN (FROM common_openings)) > sum(length(line))
), templates AS (
    SELECT content FROM distinct_texts ANTI JOIN copies USING (digest)
    WHERE content != '' GROUP BY content
    HAVING count(DISTINCT source) >= 3
), judged AS (
    SELECT *, content IN (FROM templates) AS goes FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
