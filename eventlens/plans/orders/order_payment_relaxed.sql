WITH followed AS (
    SELECT *, lead(if(event_type = 'pay', seq, NULL) IGNORE NULLS) OVER history AS next_seq,
        lead(if(event_type = 'pay', epoch_s, NULL) IGNORE NULLS) OVER history AS next_s
    FROM $order_steps
    WINDOW history AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT seq AS create_seq, order_id, epoch_s AS create_s,
    if(next_s < epoch_s + 900, 'matched', 'timeout') AS status,
    if(status = 'matched', next_seq, NULL) AS pay_seq, if(status = 'matched', next_s, NULL) AS pay_s
FROM followed
WHERE event_type = 'create'
