-- Visit actions with typed date and time, every stored row kept (DuckDB).
raw_acts AS (
SELECT action_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
       try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM user_visit_action
)
