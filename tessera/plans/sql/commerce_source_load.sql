WITH bad_customers AS (
  SELECT id FROM raw_customers
  WHERE email IS NULL OR length(email) > 255 OR length(address) > 255 OR length(state) > 50 OR length(phone) > 20
     OR length(zip_code) > 20 OR length(first_name) > 100 OR length(last_name) > 100 OR length(city) > 100 OR length(country) > 100
),
bad_products AS (
  SELECT id FROM raw_products
  WHERE name IS NULL OR price IS NULL OR length(name) > 255 OR length(category) > 100 OR length(subcategory) > 100 OR length(brand) > 100
),
bad_orders AS (
  SELECT id FROM raw_orders
  WHERE customer_id IS NULL OR order_date IS NULL OR length(status) > 50 OR length(shipping_address) > 255 OR length(shipping_city) > 100
     OR length(shipping_state) > 50 OR length(shipping_zip_code) > 20 OR length(shipping_country) > 100
),
customers AS (SELECT DISTINCT id FROM raw_customers WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM bad_customers WHERE id IS NOT NULL)),
products AS (SELECT DISTINCT id FROM raw_products WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM bad_products WHERE id IS NOT NULL)),
orders AS (
  SELECT DISTINCT id FROM raw_orders
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM bad_orders WHERE id IS NOT NULL) AND customer_id IN (SELECT id FROM customers)
)
SELECT DISTINCT id, order_id, product_id, quantity, unit_price, discount_amount, line_total, created_at
FROM raw_order_items
WHERE id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND order_id IN (SELECT id FROM orders) AND product_id IN (SELECT id FROM products)
