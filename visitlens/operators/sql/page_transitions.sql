SELECT action_id, session_id, from_page, to_page FROM trans
