SELECT click_category_id, session_id, count(*) AS click_count
FROM acts WHERE kind = 'click' GROUP BY 1, 2
