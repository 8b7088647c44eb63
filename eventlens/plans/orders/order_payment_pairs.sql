WITH steps AS $order_steps
SELECT creation.seq AS create_seq, payment.seq AS pay_seq, creation.order_id,
    creation.epoch_s AS create_s, payment.epoch_s AS pay_s, pay_s - create_s AS delay_s
FROM (SELECT * FROM steps WHERE event_type = 'create') AS creation
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'pay') AS payment
    ON payment.order_id = creation.order_id
    AND payment.epoch_s - creation.epoch_s BETWEEN 0 AND 899
