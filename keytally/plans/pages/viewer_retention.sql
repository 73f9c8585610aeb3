WITH active AS (
    SELECT DISTINCT user_id, log_time::DATE AS log_day FROM {{views}} WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(log_day) AS cohort_day, count(*) OVER (PARTITION BY min(log_day)) AS cohort_users
    FROM active GROUP BY user_id
)
SELECT cohort_day, (log_day - cohort_day)::INTEGER AS days_since, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_day, log_day, cohort_users
