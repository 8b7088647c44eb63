SELECT item_id, window_end_s, coalesce(history.views, 0) AS views_before,
    views_before + delivery.views AS views_after,
    if(views_before = 0, 'inserted', 'updated') AS merge_action
FROM $delivered_view_counts AS delivery
LEFT JOIN $item_window_counts AS history USING (item_id, window_end_s)
