WITH followed AS (
    SELECT *, min(epoch_s) FILTER (behavior = 'buy') OVER onward AS buy_s
    FROM $shop_events
    WINDOW onward AS (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, seq DESC)
)
SELECT seq AS cart_seq, user_id, item_id, epoch_s AS cart_s, epoch_s + 900 AS deadline_s
FROM followed
WHERE behavior = 'cart' AND (buy_s IS NULL OR buy_s >= deadline_s)
