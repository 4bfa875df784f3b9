WITH j AS (SELECT t.from_page, t.to_page, count(*) AS jumps FROM trans t
           JOIN flow_pairs p ON t.from_page = p.from_page AND t.to_page = p.to_page GROUP BY 1, 2),
     v AS (SELECT page_id AS from_page, count(*) AS visits FROM acts GROUP BY 1)
SELECT concat(j.from_page, '-', j.to_page) AS page_jump, j.from_page, j.to_page, jumps, visits,
       CAST(jumps AS DOUBLE) / visits AS ratio
FROM j JOIN v USING (from_page)
