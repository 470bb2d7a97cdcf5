SELECT order_item_id, reason FROM (
  SELECT id AS order_item_id, 'negative_quantity' AS reason FROM raw_order_items WHERE quantity < 0
  UNION SELECT id, 'unknown_order' FROM raw_order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM raw_orders)
  UNION SELECT id, 'unknown_product' FROM raw_order_items WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM raw_products)
)
