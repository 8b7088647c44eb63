SELECT window_end_s, concat_ws(
    chr(10),
    '',
    repeat('=', 36),
    '时间: ' || strftime(make_timestamp(window_end_s * 1000000), '%Y-%m-%d %H:%M:%S.0'),
    string_agg(format('No{}:  URL={},  流量={}', rank_no, url, requests), chr(10) ORDER BY rank_no),
    repeat('=', 36),
    ''
) AS report
FROM $url_ranking
GROUP BY window_end_s
