WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY window_end_s ORDER BY views DESC, item_id) AS rank_no
    FROM $delivered_view_counts
    QUALIFY rank_no <= 5
)
SELECT window_end_s, concat_ws(
    chr(10),
    repeat('=', 36),
    '时间: ' || strftime(make_timestamp(window_end_s * 1000000), '%Y-%m-%d %H:%M:%S.0'),
    string_agg(
        format('NO.{}:商品ID：{},浏览量：{},', rank_no, item_id, views), chr(10) ORDER BY rank_no
    ),
    repeat('=', 36),
    ''
) AS report
FROM ranked
GROUP BY window_end_s
