WITH purchases AS (
    SELECT DISTINCT user_id, item_id, epoch_s FROM user_behavior WHERE behavior = 'buy'
), partners AS (
    SELECT one.item_id, other.item_id AS partner_id, count(DISTINCT user_id) AS shared_buyers
    FROM purchases AS one JOIN purchases AS other USING (user_id)
    WHERE one.item_id != other.item_id AND abs(one.epoch_s - other.epoch_s) < 3600
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER by_buyers)::INTEGER AS rank_no, partner_id, shared_buyers
FROM partners
WINDOW by_buyers AS (PARTITION BY item_id ORDER BY shared_buyers DESC, partner_id)
QUALIFY rank_no <= 5
