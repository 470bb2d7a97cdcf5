WITH items AS (SELECT DISTINCT * FROM raw_order_items),
orders AS (SELECT DISTINCT * FROM raw_orders),
products AS (SELECT * FROM raw_products),
lines AS (
  SELECT i.id AS order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         i.discount_amount, i.line_total, i.created_at,
         p.name AS product_name, p.category, p.subcategory, p.brand, p.cost AS product_cost,
         o.customer_id, o.order_date, o.status AS order_status,
         CAST(i.quantity * p.cost AS DECIMAL(18,2)) AS total_cost,
         CAST(i.line_total - i.quantity * p.cost AS DECIMAL(18,2)) AS gross_profit
  FROM items i
  LEFT JOIN products p ON i.product_id = p.id
  LEFT JOIN orders o ON i.order_id = o.id
),
rollup AS (
  SELECT o.customer_id, o.id AS order_id, o.order_date, o.status, o.total_amount,
         CAST(COALESCE(a.products_count, 0) AS BIGINT) AS products_count,
         a.total_quantity, a.order_revenue, a.order_cost, a.order_profit, o.created_at
  FROM orders o
  LEFT JOIN (
    SELECT order_id, COUNT(DISTINCT product_id) AS products_count,
           CAST(SUM(quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(line_total) AS DECIMAL(18,2)) AS order_revenue,
           CAST(SUM(total_cost) AS DECIMAL(18,2)) AS order_cost,
           CAST(SUM(gross_profit) AS DECIMAL(18,2)) AS order_profit
    FROM lines GROUP BY order_id
  ) a ON a.order_id = o.id
),
fct AS (
  SELECT order_id, customer_id, order_date, status, products_count, total_quantity,
         order_revenue, order_cost, order_profit,
         CASE WHEN order_revenue > 0 THEN CAST(order_profit AS DOUBLE) / CAST(order_revenue AS DOUBLE) * 100
              ELSE 0.0 END AS profit_margin_pct,
         created_at
  FROM rollup
),
dim_customers AS (
  SELECT c.id AS customer_id, c.first_name, c.last_name, c.email, c.phone, c.address, c.city,
         c.state, c.zip_code, c.country, c.created_at AS customer_created_at,
         CAST(COALESCE(f.lifetime_orders, 0) AS BIGINT) AS lifetime_orders,
         CAST(COALESCE(f.lifetime_revenue, 0) AS DECIMAL(18,2)) AS lifetime_revenue,
         CAST(COALESCE(f.lifetime_profit, 0) AS DECIMAL(18,2)) AS lifetime_profit,
         COALESCE(f.avg_order_value, 0.0) AS avg_order_value,
         f.first_order_date, f.last_order_date,
         CASE WHEN COALESCE(f.lifetime_orders, 0) >= 10 THEN 'VIP'
              WHEN COALESCE(f.lifetime_orders, 0) >= 5 THEN 'Loyal'
              WHEN COALESCE(f.lifetime_orders, 0) >= 2 THEN 'Regular'
              WHEN COALESCE(f.lifetime_orders, 0) = 1 THEN 'One-time'
              ELSE 'New' END AS customer_segment
  FROM raw_customers c
  LEFT JOIN (
    SELECT customer_id, COUNT(*) AS lifetime_orders,
           CAST(SUM(order_revenue) AS DECIMAL(18,2)) AS lifetime_revenue,
           CAST(SUM(order_profit) AS DECIMAL(18,2)) AS lifetime_profit,
           CAST(SUM(order_revenue) AS DOUBLE) / COUNT(order_revenue) AS avg_order_value,
           MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
    FROM fct GROUP BY customer_id
  ) f ON f.customer_id = c.id
),
dim_products AS (
  SELECT p.id AS product_id, p.name AS product_name, p.category, p.subcategory, p.brand,
         p.price AS current_price, p.cost AS current_cost, p.stock_quantity,
         p.created_at AS product_created_at,
         CAST(COALESCE(s.times_ordered, 0) AS BIGINT) AS times_ordered,
         CAST(COALESCE(s.total_quantity_sold, 0) AS BIGINT) AS total_quantity_sold,
         CAST(COALESCE(s.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(COALESCE(s.total_profit, 0) AS DECIMAL(18,2)) AS total_profit,
         COALESCE(s.avg_selling_price, 0.0) AS avg_selling_price,
         CASE WHEN COALESCE(s.total_quantity_sold, 0) >= 100 THEN 'Best Seller'
              WHEN COALESCE(s.total_quantity_sold, 0) >= 50 THEN 'Popular'
              WHEN COALESCE(s.total_quantity_sold, 0) >= 10 THEN 'Moderate'
              WHEN COALESCE(s.total_quantity_sold, 0) > 0 THEN 'Slow Moving'
              ELSE 'No Sales' END AS product_performance
  FROM products p
  LEFT JOIN (
    SELECT product_id, COUNT(DISTINCT order_id) AS times_ordered,
           CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(SUM(line_total) AS DECIMAL(18,2)) AS total_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(18,2)) AS total_profit,
           CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_selling_price
    FROM lines GROUP BY product_id
  ) s ON s.product_id = p.id
)
, c AS (
  SELECT strftime(first_order_date, '%Y-%m') AS cohort, * FROM dim_customers WHERE first_order_date IS NOT NULL
)
SELECT cohort, COUNT(*) AS cohort_size, CAST(SUM(lifetime_orders) AS BIGINT) AS total_orders,
       CAST(SUM(lifetime_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST((CAST(sign(CAST(SUM(lifetime_orders) AS HUGEINT) * 100) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(lifetime_orders) AS HUGEINT) * 100) + abs(COUNT(*))) // (2 * abs(COUNT(*)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(4,3))) AS DECIMAL(18,2)) AS avg_orders_per_customer,
       CAST((CAST(sign(CAST((SUM(lifetime_revenue)) * 100 AS HUGEINT)) * sign(COUNT(*)) * ((2 * abs(CAST((SUM(lifetime_revenue)) * 100 AS HUGEINT)) + abs(COUNT(*))) // (2 * abs(COUNT(*)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(4,3))) AS DECIMAL(18,2)) AS avg_ltv,
       COUNT(*) FILTER (WHERE customer_segment = 'VIP') AS vip_customers,
       COUNT(*) FILTER (WHERE customer_segment = 'Loyal') AS loyal_customers,
       COUNT(*) FILTER (WHERE customer_segment = 'Regular') AS regular_customers,
       COUNT(*) FILTER (WHERE customer_segment = 'One-time') AS onetime_customers,
       CAST((CAST(sign(CAST(COUNT(*) FILTER (WHERE customer_segment = 'One-time') AS HUGEINT) * 10000) * sign(COUNT(*)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE customer_segment = 'One-time') AS HUGEINT) * 10000) + abs(COUNT(*))) // (2 * abs(COUNT(*)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(4,3))) AS DECIMAL(18,2)) AS churn_rate_pct
FROM c GROUP BY cohort ORDER BY cohort DESC
