SELECT a.action_id, a.city_id, c.city_name, c.area, a.click_product_id, p.product_name, p.extend_info
FROM acts a
LEFT JOIN city_info c ON c.city_id = a.city_id AND c.area = 'north'
LEFT JOIN product_info p ON p.product_id = a.click_product_id AND p.extend_info = 'first_party'
