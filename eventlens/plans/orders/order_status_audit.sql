WITH followed AS (
    SELECT *, lead(event_type) OVER history AS next_type, lead(epoch_s) OVER history AS next_s
    FROM $order_steps
    WINDOW history AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT seq AS create_seq, order_id, epoch_s AS create_s,
    CASE
        WHEN next_s IS NULL OR next_s >= epoch_s + 900 THEN 'timeout'
        WHEN next_type = 'pay' THEN 'matched'
        ELSE 'discarded'
    END AS status,
    next_type, next_s
FROM followed
WHERE event_type = 'create'
