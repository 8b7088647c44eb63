SELECT * FROM $hot_items_job WHERE window_end_s <= (SELECT max(epoch_s) FROM $shop_events)
