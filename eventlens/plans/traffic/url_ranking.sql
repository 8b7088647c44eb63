-- The five most requested URLs of each sliding minute.
SELECT *,
    row_number() OVER (PARTITION BY window_end_s ORDER BY requests DESC, url)::INTEGER AS rank_no
FROM $url_window_counts
QUALIFY rank_no <= 5
