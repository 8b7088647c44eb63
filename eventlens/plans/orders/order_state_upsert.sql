SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS created_s,
    min(epoch_s) FILTER (event_type = 'pay') AS paid_s,
    last(event_type ORDER BY epoch_s, seq) AS last_event_type, max(epoch_s) AS last_event_s,
    count(*) AS event_count
FROM $order_steps
GROUP BY order_id
