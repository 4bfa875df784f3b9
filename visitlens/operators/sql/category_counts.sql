SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM tokens GROUP BY category_id
