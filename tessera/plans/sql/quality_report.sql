SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'unique_raw_customers_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT table_name, key_value, occurrences FROM (
  SELECT 'raw_customers' AS table_name, id AS key_value, COUNT(*) AS occurrences FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, COUNT(*) FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, COUNT(*) FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, COUNT(*) FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
)) WHERE table_name = 'raw_customers')
  UNION ALL SELECT 'unique_raw_products_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT table_name, key_value, occurrences FROM (
  SELECT 'raw_customers' AS table_name, id AS key_value, COUNT(*) AS occurrences FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, COUNT(*) FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, COUNT(*) FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, COUNT(*) FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
)) WHERE table_name = 'raw_products')
  UNION ALL SELECT 'unique_raw_orders_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT table_name, key_value, occurrences FROM (
  SELECT 'raw_customers' AS table_name, id AS key_value, COUNT(*) AS occurrences FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, COUNT(*) FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, COUNT(*) FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, COUNT(*) FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
)) WHERE table_name = 'raw_orders')
  UNION ALL SELECT 'unique_raw_order_items_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT table_name, key_value, occurrences FROM (
  SELECT 'raw_customers' AS table_name, id AS key_value, COUNT(*) AS occurrences FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, COUNT(*) FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, COUNT(*) FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, COUNT(*) FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
)) WHERE table_name = 'raw_order_items')
  UNION ALL SELECT 'not_null_required' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (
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
) WHERE null_rows > 0)
  UNION ALL SELECT 'relationships_raw_orders_customer_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT relationship, key_value, child_rows FROM (
  SELECT 'raw_orders.customer_id' AS relationship, customer_id AS key_value, COUNT(*) AS child_rows
  FROM (SELECT DISTINCT * FROM raw_orders) o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers) GROUP BY customer_id
  UNION ALL
  SELECT 'raw_order_items.order_id', order_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders) GROUP BY order_id
  UNION ALL
  SELECT 'raw_order_items.product_id', product_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products) GROUP BY product_id
)) WHERE relationship = 'raw_orders.customer_id')
  UNION ALL SELECT 'relationships_raw_order_items_order_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT relationship, key_value, child_rows FROM (
  SELECT 'raw_orders.customer_id' AS relationship, customer_id AS key_value, COUNT(*) AS child_rows
  FROM (SELECT DISTINCT * FROM raw_orders) o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers) GROUP BY customer_id
  UNION ALL
  SELECT 'raw_order_items.order_id', order_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders) GROUP BY order_id
  UNION ALL
  SELECT 'raw_order_items.product_id', product_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products) GROUP BY product_id
)) WHERE relationship = 'raw_order_items.order_id')
  UNION ALL SELECT 'relationships_raw_order_items_product_id' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT * FROM (SELECT relationship, key_value, child_rows FROM (
  SELECT 'raw_orders.customer_id' AS relationship, customer_id AS key_value, COUNT(*) AS child_rows
  FROM (SELECT DISTINCT * FROM raw_orders) o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers) GROUP BY customer_id
  UNION ALL
  SELECT 'raw_order_items.order_id', order_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders) GROUP BY order_id
  UNION ALL
  SELECT 'raw_order_items.product_id', product_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products) GROUP BY product_id
)) WHERE relationship = 'raw_order_items.product_id')
  UNION ALL SELECT 'accepted_values_stem_family' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT stem_family, COUNT(*) AS occurrences FROM stem_family_map
WHERE stem_family IS NOT NULL AND stem_family NOT IN ('Keys', 'Bass', 'Drums', 'Guitar', 'Lead', 'Pad', 'Chords')
GROUP BY stem_family)
  UNION ALL SELECT 'order_totals_match' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT o.id AS order_id, o.total_amount AS order_total, s.calculated_total,
       CAST(abs(o.total_amount - s.calculated_total) AS DECIMAL(18,2)) AS difference
FROM (SELECT DISTINCT id, total_amount FROM raw_orders) o
JOIN (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(18,2)) AS calculated_total
      FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id) s ON s.order_id = o.id
WHERE abs(o.total_amount - s.calculated_total) > 0.01)
  UNION ALL SELECT 'no_negative_quantities' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT DISTINCT id AS order_item_id, order_id, product_id, quantity FROM raw_order_items WHERE quantity < 0)
  UNION ALL SELECT 'positive_prices' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT id AS product_id, name AS product_name, price, cost FROM raw_products WHERE price <= 0 OR cost < 0)
  UNION ALL SELECT 'valid_order_status' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT DISTINCT id AS order_id, status FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'shipped', 'completed', 'cancelled', 'refunded'))
)
