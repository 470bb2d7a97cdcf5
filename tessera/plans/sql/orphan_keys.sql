SELECT relationship, key_value, child_rows FROM (
  SELECT 'raw_orders.customer_id' AS relationship, customer_id AS key_value, COUNT(*) AS child_rows
  FROM (SELECT DISTINCT * FROM raw_orders) o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers) GROUP BY customer_id
  UNION ALL
  SELECT 'raw_order_items.order_id', order_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders) GROUP BY order_id
  UNION ALL
  SELECT 'raw_order_items.product_id', product_id, COUNT(*)
  FROM (SELECT DISTINCT * FROM raw_order_items) i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products) GROUP BY product_id
)
