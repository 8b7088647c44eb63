SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
    make_timestamp(epoch_s * 1000000)::DATE AS event_date
FROM $shop_events
