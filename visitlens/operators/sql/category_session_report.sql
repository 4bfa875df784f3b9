WITH sel AS (
  SELECT a.* FROM acts a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date BETWEEN DATE '2025-06-03' AND DATE '2025-06-26' AND u.age BETWEEN 20 AND 50),
tok AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                        WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
                        WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
                        ELSE [] END) AS category_id
  FROM sel),
top AS (
  SELECT category_id FROM (
    SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
           count(*) FILTER (WHERE kind = 'pay') AS p
    FROM tok GROUP BY 1) ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10),
counted AS (
  SELECT click_category_id, session_id, count(*) AS click_count FROM sel
  WHERE kind = 'click' AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top) GROUP BY 1, 2)
SELECT click_category_id AS category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY click_category_id ORDER BY click_count DESC, session_id) AS rank FROM counted)
WHERE rank <= 10
