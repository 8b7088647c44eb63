WITH preceded AS (
    SELECT *, lag(event_type) OVER history AS previous_type,
        max(epoch_s) FILTER (event_type = 'create') OVER history AS create_s
    FROM $order_steps
    WHERE event_type IN ('create', 'pay')
    WINDOW history AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT seq AS pay_seq, order_id, epoch_s AS pay_s, create_s,
    CASE
        WHEN create_s IS NULL THEN 'no_create'
        WHEN previous_type = 'pay' THEN 'paid_again'
        WHEN epoch_s - create_s >= 900 THEN 'after_deadline'
    END AS reason
FROM preceded
WHERE event_type = 'pay' AND reason IS NOT NULL
