WITH in_order AS (
    SELECT * FROM $order_steps QUALIFY epoch_s = max(epoch_s) OVER (ORDER BY seq)
), live AS (
    SELECT seq AS create_seq,
        CASE
            WHEN coalesce(lead(epoch_s) OVER history >= epoch_s + 900, true) THEN 'timeout'
            WHEN lead(event_type) OVER history = 'pay' THEN 'matched'
            ELSE 'discarded'
        END AS status
    FROM in_order
    WINDOW history AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT create_seq, order_id, create_s, coalesce(live.status, 'dropped') AS live_status,
    final.status AS final_status
FROM $order_status_audit AS final
LEFT JOIN live USING (create_seq)
WHERE live_status <> final_status
