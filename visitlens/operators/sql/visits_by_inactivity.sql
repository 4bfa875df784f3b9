-- A visit ends where the user's next action comes more than 30 minutes later.
WITH gaps AS (
  SELECT *, CASE WHEN action_time - lag(action_time) OVER w <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS starts
  FROM acts WINDOW w AS (PARTITION BY user_id ORDER BY action_time, action_id)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY user_id ORDER BY action_time, action_id) AS BIGINT) AS visit_no FROM gaps)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM numbered GROUP BY user_id, visit_no
