SELECT id AS order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       rpad(dayname(order_date), 9, ' ') AS day_of_week, rpad(monthname(order_date), 9, ' ') AS month_name
FROM (SELECT DISTINCT * FROM raw_orders)
