SELECT DISTINCT id AS order_item_id, order_id, product_id, quantity FROM raw_order_items WHERE quantity < 0
