WITH stepped AS (
    SELECT *, record_offset - lag(record_offset) OVER offsets - 1 AS gap
    FROM topic_records
    WINDOW offsets AS (PARTITION BY topic, partition_no ORDER BY record_offset)
)
SELECT topic, partition_no, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS next_offset, count(DISTINCT record_offset) AS records,
    count(*) - records AS redelivered, next_offset - first_offset - records AS missing,
    count(*) FILTER (gap > 0) AS gaps, greatest(max(gap), 0) AS longest_gap
FROM stepped
GROUP BY topic, partition_no
