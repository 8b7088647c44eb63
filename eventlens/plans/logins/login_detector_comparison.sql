WITH warnings AS (
    SELECT user_id, 'burst' AS detector FROM $login_burst_job
    UNION ALL SELECT user_id, 'arrival' FROM $login_consecutive_job
    UNION ALL SELECT user_id, 'pattern' FROM $login_pattern_job
)
SELECT user_id, count(*) FILTER (detector = 'burst') AS burst_alerts,
    count(*) FILTER (detector = 'arrival') AS arrival_alerts,
    count(*) FILTER (detector = 'pattern') AS pattern_alerts
FROM warnings
GROUP BY user_id
