SELECT a.action_id, a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword, a.click_category_id,
       a.click_product_id, a.order_category_ids, a.order_product_ids, a.pay_category_ids, a.pay_product_ids, a.city_id
FROM acts a JOIN user_info u ON a.user_id = u.user_id
WHERE a.date BETWEEN DATE '2025-06-03' AND DATE '2025-06-26' AND u.age BETWEEN 20 AND 50
