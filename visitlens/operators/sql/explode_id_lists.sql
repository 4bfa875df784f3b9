SELECT action_id, list_column, token FROM (
  SELECT action_id, col AS list_column, unnest(string_split(ids, ',')) AS token
  FROM (SELECT action_id, 'order_category_ids' AS col, order_category_ids AS ids FROM acts
        UNION ALL SELECT action_id, 'order_product_ids', order_product_ids FROM acts
        UNION ALL SELECT action_id, 'pay_category_ids', pay_category_ids FROM acts
        UNION ALL SELECT action_id, 'pay_product_ids', pay_product_ids FROM acts)
  WHERE ids IS NOT NULL)
WHERE token <> ''
