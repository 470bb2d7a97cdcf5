SELECT id AS order_item_id,
       md5(CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|' || CAST(discount_amount AS VARCHAR)) AS line_key
FROM (SELECT DISTINCT * FROM raw_order_items)
