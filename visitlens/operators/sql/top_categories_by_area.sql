SELECT * FROM (
  SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INT) AS rank,
         category_id, click_count, order_count, pay_count
  FROM (SELECT c.area, t.category_id,
               count(*) FILTER (WHERE kind = 'click') AS click_count,
               count(*) FILTER (WHERE kind = 'order') AS order_count,
               count(*) FILTER (WHERE kind = 'pay') AS pay_count
        FROM tokens t JOIN city_info c ON t.city_id = c.city_id GROUP BY 1, 2))
WHERE rank <= 10
