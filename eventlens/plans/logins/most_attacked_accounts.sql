WITH placed AS (
    SELECT user_id,
        floor(epoch_s / 300)::BIGINT * 300 + unnest(generate_series(300, 3600, 300)) AS window_end_s
    FROM $login_alerts
)
SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY alerts DESC, user_id)::INTEGER AS rank_no,
    user_id, alerts
FROM (SELECT user_id, window_end_s, count(*) AS alerts FROM placed GROUP BY ALL)
QUALIFY rank_no <= 5
