SELECT from_page AS page_id, count(*) AS visits, count(*) FILTER (WHERE to_page IS NULL) AS exits,
       CAST(count(*) FILTER (WHERE to_page IS NULL) AS DOUBLE) / count(*) AS exit_rate
FROM trans GROUP BY from_page
