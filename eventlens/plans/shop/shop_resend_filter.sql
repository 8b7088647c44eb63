SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, epoch_s
FROM $shop_events
GROUP BY ALL
