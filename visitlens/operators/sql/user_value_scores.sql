-- Paying users with scores from 1 to 5 for their last payment, number of payments and products bought.
WITH paid AS (
  SELECT user_id, max(date) AS last_paid, count(*) AS payments,
         CAST(sum(coalesce(len(list_filter(string_split(pay_product_ids, ','), lambda x: x <> '')), 0)) AS BIGINT) AS products
  FROM acts WHERE kind = 'pay' GROUP BY user_id),
shares AS (
  SELECT *, count(*) OVER () AS n, count(*) OVER (ORDER BY last_paid) AS r, count(*) OVER (ORDER BY payments) AS f, count(*) OVER (ORDER BY products) AS v
  FROM paid)
SELECT user_id, last_paid, payments, products, CAST((5 * r + n - 1) // n AS INT) AS recency_score,
       CAST((5 * f + n - 1) // n AS INT) AS frequency_score, CAST((5 * v + n - 1) // n AS INT) AS volume_score
FROM shares
