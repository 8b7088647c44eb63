SELECT window_end_s, count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM $windowed_requests
GROUP BY window_end_s
