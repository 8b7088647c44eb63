WITH days AS (
    SELECT user_id, epoch_s // 86400 AS day
    FROM user_behavior
    WHERE user_id IS NOT NULL AND epoch_s BETWEEN 0 AND 4102444799
    UNION
    SELECT user_id, epoch_s // 86400 FROM $shop_events
), users AS (
    SELECT user_id, min(day) AS cohort FROM days GROUP BY user_id
), cohorts AS (
    SELECT cohort, count(*) AS cohort_users FROM users GROUP BY cohort
)
SELECT cohort * 86400 AS cohort_day_s, (day - cohort)::INTEGER AS days_later, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM days JOIN users USING (user_id) JOIN cohorts USING (cohort)
GROUP BY cohort, day, cohort_users
