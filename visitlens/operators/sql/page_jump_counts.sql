SELECT t.from_page, t.to_page, count(*) AS jump_count FROM trans t
JOIN flow_pairs p ON t.from_page = p.from_page AND t.to_page = p.to_page GROUP BY 1, 2
