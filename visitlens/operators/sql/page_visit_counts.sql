SELECT page_id, count(*) AS visit_count FROM acts WHERE page_id IN (1, 2, 3, 4, 5, 6) GROUP BY 1
