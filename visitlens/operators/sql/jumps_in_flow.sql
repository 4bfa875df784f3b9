SELECT action_id, session_id, t.from_page, t.to_page FROM trans t
JOIN flow_pairs p ON t.from_page = p.from_page AND t.to_page = p.to_page
