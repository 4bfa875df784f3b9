SELECT a.click_product_id, p.product_name, p.extend_info, a.click_count
FROM (SELECT click_product_id, count(*) AS click_count FROM acts WHERE kind = 'click' GROUP BY 1) a
LEFT JOIN product_info p ON a.click_product_id = p.product_id
