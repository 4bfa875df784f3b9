SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       count(*) AS actions, count(DISTINCT page_id) AS pages,
       count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS pays,
       count(*) FILTER (WHERE kind IS NULL AND search_keyword IS NOT NULL) AS searches
FROM acts GROUP BY session_id
