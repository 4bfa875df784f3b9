-- Users of each first-seen day that are active again on later days.
WITH days AS (SELECT DISTINCT user_id, date FROM acts),
cohorts AS (SELECT user_id, min(date) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS users FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(date - cohort_date AS INT) AS days_after, count(*) AS active_users, CAST(count(*) AS DOUBLE) / any_value(users) AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, date
