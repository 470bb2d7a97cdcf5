SELECT * FROM (
  SELECT 'raw_customers' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_customers)
  UNION ALL SELECT 'raw_customers' AS table_name, 'email' AS column_name, COUNT(*) FILTER (WHERE email IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_customers)
  UNION ALL SELECT 'raw_products' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_products)
  UNION ALL SELECT 'raw_products' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_products)
  UNION ALL SELECT 'raw_products' AS table_name, 'price' AS column_name, COUNT(*) FILTER (WHERE price IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_products)
  UNION ALL SELECT 'raw_orders' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_orders)
  UNION ALL SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_orders)
  UNION ALL SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, COUNT(*) FILTER (WHERE order_date IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_orders)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'raw_order_items' AS table_name, 'line_total' AS column_name, COUNT(*) FILTER (WHERE line_total IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM raw_order_items)
  UNION ALL SELECT 'stem_family_map' AS table_name, 'stem_type' AS column_name, COUNT(*) FILTER (WHERE stem_type IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM stem_family_map)
  UNION ALL SELECT 'stem_family_map' AS table_name, 'stem_family' AS column_name, COUNT(*) FILTER (WHERE stem_family IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM stem_family_map)
) WHERE null_rows > 0
