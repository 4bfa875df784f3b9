-- Distinct visit actions with typed date and time, the kind and the counted category tokens.
-- Shared prelude of the category and flow expected-result queries (DuckDB).
acts AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT action_id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         user_id, session_id, page_id,
         try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
         search_keyword, click_category_id, click_product_id,
         order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
         row_number() OVER (PARTITION BY action_id) AS rn
  FROM user_visit_action) WHERE rn = 1
),
tokens AS (
SELECT action_id, date, user_id, session_id, city_id, kind,
       unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                        WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
                        WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
                        ELSE [] END) AS category_id
FROM acts
)
