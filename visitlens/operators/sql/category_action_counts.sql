SELECT category_id, kind AS action, count(*) AS action_count FROM tokens GROUP BY 1, 2
