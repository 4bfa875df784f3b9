WITH sel AS (
  SELECT a.* FROM acts a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date BETWEEN DATE '2025-06-03' AND DATE '2025-06-26' AND u.age BETWEEN 20 AND 50),
tok AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                        WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
                        WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
                        ELSE [] END) AS category_id
  FROM sel)
SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM tok GROUP BY 1 ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
