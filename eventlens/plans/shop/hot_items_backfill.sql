SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY views DESC, item_id)::INTEGER AS rank_no,
    item_id, views
FROM $item_window_counts
QUALIFY rank_no <= 5
