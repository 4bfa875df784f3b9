SELECT a.action_id, a.session_id, a.user_id, a.date, u.age, u.professional, u.gender
FROM raw_acts a JOIN user_info u ON a.user_id = u.user_id
