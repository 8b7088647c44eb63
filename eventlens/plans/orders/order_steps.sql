-- The order events that have an order and a time.
SELECT * FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
