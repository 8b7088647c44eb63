SELECT * FROM (
    SELECT create_seq, order_id, create_s, create_s + 900 AS deadline_s,
        create_s + 900 - (SELECT max(epoch_s) FROM $order_steps) AS remaining_s
    FROM $order_status_audit
    WHERE next_s IS NULL
)
WHERE remaining_s > 0
