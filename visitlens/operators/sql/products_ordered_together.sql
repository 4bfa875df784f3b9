-- Pairs of products that share an order, and how much more often than chance.
WITH items AS (SELECT DISTINCT action_id, unnest(string_split(order_product_ids, ',')) AS product FROM acts WHERE kind = 'order'),
kept AS (SELECT * FROM items WHERE product <> ''),
single AS (SELECT product, count(*) AS orders FROM kept GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT action_id) FROM kept) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM kept a JOIN kept b ON a.action_id = b.action_id AND a.product < b.product
JOIN single x ON x.product = a.product JOIN single y ON y.product = b.product GROUP BY ALL
