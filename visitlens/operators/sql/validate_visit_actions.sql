WITH r AS (
  SELECT a.action_id,
         [CASE WHEN NOT EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = a.user_id) THEN 'unknown_user' END,
          CASE WHEN NOT EXISTS (SELECT 1 FROM city_info c WHERE c.city_id = a.city_id) THEN 'unknown_city' END,
          CASE WHEN a.kind = 'click' AND NOT EXISTS (SELECT 1 FROM product_info p WHERE p.product_id = a.click_product_id)
               THEN 'unknown_product' END,
          CASE WHEN a.click_category_id IS NULL OR a.click_product_id IS NULL THEN 'null_click_id' END,
          CASE WHEN (a.order_category_ids IS NOT NULL AND (a.order_category_ids = '' OR list_contains(string_split(a.order_category_ids, ','), '')))
                 OR (a.order_product_ids IS NOT NULL AND (a.order_product_ids = '' OR list_contains(string_split(a.order_product_ids, ','), '')))
                 OR (a.pay_category_ids IS NOT NULL AND (a.pay_category_ids = '' OR list_contains(string_split(a.pay_category_ids, ','), '')))
                 OR (a.pay_product_ids IS NOT NULL AND (a.pay_product_ids = '' OR list_contains(string_split(a.pay_product_ids, ','), '')))
               THEN 'bad_list' END,
          CASE WHEN a.date IS NULL OR a.action_time IS NULL OR a.date <> CAST(a.action_time AS DATE) THEN 'date_mismatch' END
         ] AS reasons
  FROM acts a)
SELECT action_id, reason FROM (SELECT action_id, unnest(reasons) AS reason FROM r) WHERE reason IS NOT NULL
