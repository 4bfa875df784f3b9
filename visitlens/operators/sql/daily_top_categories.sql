SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INT) AS rank,
         category_id, click_count, order_count, pay_count
  FROM (SELECT date, category_id,
               count(*) FILTER (WHERE kind = 'click') AS click_count,
               count(*) FILTER (WHERE kind = 'order') AS order_count,
               count(*) FILTER (WHERE kind = 'pay') AS pay_count
        FROM tokens GROUP BY date, category_id))
WHERE rank <= 10
