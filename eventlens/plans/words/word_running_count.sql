SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, token_no) AS running_count FROM $tokens
