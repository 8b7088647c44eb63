-- All requests per URL and sliding minute.
SELECT url, window_end_s, count(*) AS requests FROM $windowed_requests GROUP BY ALL
