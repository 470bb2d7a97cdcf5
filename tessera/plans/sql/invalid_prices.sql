SELECT id AS product_id, name AS product_name, price, cost FROM raw_products WHERE price <= 0 OR cost < 0
