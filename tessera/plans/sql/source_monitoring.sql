WITH violations AS (
SELECT DISTINCT table_name, id, rule FROM (
  SELECT 'raw_customers' AS table_name, id, 'duplicate_key' AS rule FROM raw_customers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_customers', id, 'not_null' FROM raw_customers WHERE email IS NULL
  UNION ALL SELECT 'raw_customers', id, 'too_long' FROM raw_customers WHERE length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255 OR length(phone) > 20 OR length(address) > 255 OR length(city) > 100 OR length(state) > 50 OR length(zip_code) > 20 OR length(country) > 100
  UNION ALL SELECT 'raw_products' AS table_name, id, 'duplicate_key' AS rule FROM raw_products GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_products', id, 'not_null' FROM raw_products WHERE name IS NULL OR price IS NULL
  UNION ALL SELECT 'raw_products', id, 'too_long' FROM raw_products WHERE length(name) > 255 OR length(category) > 100 OR length(subcategory) > 100 OR length(brand) > 100
  UNION ALL SELECT 'raw_orders' AS table_name, id, 'duplicate_key' AS rule FROM raw_orders GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_orders', id, 'not_null' FROM raw_orders WHERE customer_id IS NULL OR order_date IS NULL
  UNION ALL SELECT 'raw_orders', id, 'too_long' FROM raw_orders WHERE length(status) > 50 OR length(shipping_address) > 255 OR length(shipping_city) > 100 OR length(shipping_state) > 50 OR length(shipping_zip_code) > 20 OR length(shipping_country) > 100
  UNION ALL SELECT 'raw_order_items' AS table_name, id, 'duplicate_key' AS rule FROM raw_order_items GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'raw_order_items', id, 'not_null' FROM raw_order_items WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL
  UNION ALL SELECT 'raw_orders', id, 'missing_parent' FROM raw_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers)
  UNION ALL SELECT 'raw_order_items', id, 'missing_parent' FROM raw_order_items WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders)) OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products))
)
), totals AS (
SELECT o.id AS order_id, o.total_amount AS order_total, s.calculated_total,
       CAST(abs(o.total_amount - s.calculated_total) AS DECIMAL(18,2)) AS difference
FROM (SELECT DISTINCT id, total_amount FROM raw_orders) o
JOIN (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(18,2)) AS calculated_total
      FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id) s ON s.order_id = o.id
WHERE abs(o.total_amount - s.calculated_total) > 0.01
), failed AS (
  SELECT table_name, id FROM violations
  UNION SELECT 'raw_orders', order_id FROM totals
  UNION SELECT 'raw_products', id FROM raw_products WHERE price <= 0 OR cost < 0
  UNION SELECT 'raw_orders', id FROM raw_orders WHERE status NOT IN ('pending', 'processing', 'shipped', 'completed', 'cancelled', 'refunded')
  UNION SELECT 'raw_order_items', id FROM raw_order_items WHERE quantity < 0
), received AS (
  SELECT table_name, id, CAST(date_trunc('week', min(created_at)) AS DATE) AS week FROM (
    SELECT 'raw_customers' AS table_name, id, created_at FROM raw_customers
    UNION ALL SELECT 'raw_products', id, created_at FROM raw_products
    UNION ALL SELECT 'raw_orders', id, created_at FROM raw_orders
    UNION ALL SELECT 'raw_order_items', id, created_at FROM raw_order_items) GROUP BY table_name, id
), weeks AS (
  SELECT table_name, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM received), INTERVAL 7 DAY)) AS DATE) AS week
  FROM received GROUP BY table_name
  UNION SELECT table_name, NULL FROM received WHERE week IS NULL
), counted AS (
  SELECT w.table_name, w.week, COUNT(r.id) AS row_count, COUNT(f.id) AS failed_rows
  FROM weeks w LEFT JOIN received r ON r.table_name = w.table_name AND r.week IS NOT DISTINCT FROM w.week
  LEFT JOIN failed f ON f.table_name = r.table_name AND f.id = r.id GROUP BY w.table_name, w.week
)
SELECT *, CASE WHEN row_count > 0 THEN CAST(round(CAST(failed_rows * 100 AS DECIMAL(30, 10)) / row_count, 2) AS DECIMAL(18, 2)) END AS failed_pct
FROM counted
