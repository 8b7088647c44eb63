WITH steps AS (
    SELECT DISTINCT * FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), bought AS (
    SELECT *, min(epoch_s) FILTER (behavior = 'buy') OVER onward AS next_buy_s
    FROM steps
    WINDOW onward AS (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, seq DESC)
), followed AS (
    SELECT item_id, behavior, epoch_s + 900 AS deadline_s,
        min(epoch_s) FILTER (behavior = 'cart') OVER onward AS cart_s,
        min(next_buy_s) FILTER (behavior = 'cart') OVER onward AS buy_s
    FROM bought
    WINDOW onward AS (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, seq DESC)
)
SELECT item_id, count(*) AS attempts, count(*) FILTER (cart_s < deadline_s) AS reached_cart,
    count(*) FILTER (buy_s < deadline_s) AS reached_buy
FROM followed
WHERE behavior = 'pv'
GROUP BY item_id
