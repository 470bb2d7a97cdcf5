SELECT id AS order_id, order_date, CAST(year(order_date) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT * FROM raw_orders)
