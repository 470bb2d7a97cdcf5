SELECT table_name, key_value, occurrences FROM (
  SELECT 'raw_customers' AS table_name, id AS key_value, COUNT(*) AS occurrences FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, COUNT(*) FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, COUNT(*) FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, COUNT(*) FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
)
