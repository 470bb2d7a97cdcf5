SELECT DISTINCT * FROM raw_order_items
