SELECT create_seq, order_id, if(status = 'matched', 'pay', 'timeout') AS channel,
    if(status = 'matched', 'order payed successfully', 'order time out') AS message
FROM $order_status_audit
WHERE status <> 'discarded'
