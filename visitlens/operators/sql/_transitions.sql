-- Every distinct action with the next page of its session, in time order and in arrival order (DuckDB).
trans AS (
SELECT action_id, session_id, date, page_id AS from_page,
       lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS to_page,
       lead(page_id) OVER (PARTITION BY session_id ORDER BY date, action_id) AS to_page_arrival,
       row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS pos
FROM acts
),
flow_pairs AS (
SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(from_page, to_page)
)
