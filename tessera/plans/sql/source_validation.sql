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
