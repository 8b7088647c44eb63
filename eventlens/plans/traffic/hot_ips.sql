SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY requests DESC, ip)::INTEGER AS rank_no,
    ip, requests
FROM (SELECT ip, window_end_s, count(*) AS requests FROM $windowed_requests GROUP BY ALL)
QUALIFY rank_no <= 5
