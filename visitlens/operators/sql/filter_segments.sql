SELECT a.action_id, a.user_id FROM acts a JOIN user_info u ON a.user_id = u.user_id
WHERE lower(trim(u.professional, ' ')) IN ('programmer', 'manager')
  AND CAST(a.city_id AS VARCHAR) IN ('3', '7')
  AND lower(trim(u.gender, ' ')) IN ('female')
