SELECT DISTINCT id AS order_item_id, quantity, quantity >= 0 AS is_non_negative FROM raw_order_items
