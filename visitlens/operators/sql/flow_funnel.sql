-- A session reaches step i when i consecutive actions visit pages 1..i of the flow 1,2,3,4,5,6,7.
WITH nxt AS (
  SELECT session_id, page_id AS p1,
         lead(page_id, 1) OVER w AS p2, lead(page_id, 2) OVER w AS p3, lead(page_id, 3) OVER w AS p4,
         lead(page_id, 4) OVER w AS p5, lead(page_id, 5) OVER w AS p6, lead(page_id, 6) OVER w AS p7
  FROM acts WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id)),
depth AS (
  SELECT session_id, max(CASE WHEN p1 <> 1 THEN 0 WHEN p2 IS DISTINCT FROM 2 THEN 1 WHEN p3 IS DISTINCT FROM 3 THEN 2
                              WHEN p4 IS DISTINCT FROM 4 THEN 3 WHEN p5 IS DISTINCT FROM 5 THEN 4
                              WHEN p6 IS DISTINCT FROM 6 THEN 5 WHEN p7 IS DISTINCT FROM 7 THEN 6 ELSE 7 END) AS d
  FROM nxt GROUP BY session_id),
steps AS (SELECT * FROM (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)) t(step, page_id)),
counted AS (SELECT s.step, s.page_id, count(d.session_id) AS sessions FROM steps s LEFT JOIN depth d ON d.d >= s.step
            GROUP BY 1, 2)
SELECT CAST(step AS INT) AS step, CAST(page_id AS BIGINT) AS page_id, sessions,
       CASE WHEN first_value(sessions) OVER (ORDER BY step) > 0
            THEN CAST(sessions AS DOUBLE) / first_value(sessions) OVER (ORDER BY step) END AS share
FROM counted
