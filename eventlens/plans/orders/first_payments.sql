-- Each order's first creation, and its first payment from that second on.
WITH steps AS $order_steps, created AS (
    SELECT order_id, min(epoch_s) AS create_s FROM steps WHERE event_type = 'create' GROUP BY ALL
)
SELECT order_id, create_s, min(epoch_s) FILTER (event_type = 'pay' AND epoch_s >= create_s) AS pay_s
FROM created JOIN steps USING (order_id)
GROUP BY ALL
