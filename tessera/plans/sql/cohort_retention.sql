WITH revenue AS (
  SELECT order_id, SUM(line_total) AS revenue FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id
),
orders AS (
  SELECT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, r.revenue
  FROM (SELECT DISTINCT * FROM raw_orders) o LEFT JOIN revenue r ON r.order_id = o.id
  WHERE o.order_date IS NOT NULL AND o.customer_id IN (SELECT id FROM raw_customers)
),
firsts AS (SELECT customer_id, MIN(month) AS first FROM orders GROUP BY customer_id),
sizes AS (SELECT first, COUNT(*) AS cohort_size FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       cohort_size, COUNT(DISTINCT customer_id) AS active_customers, COUNT(*) AS orders,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(round(COUNT(DISTINCT customer_id) * CAST(100 AS DECIMAL(18,6)) / cohort_size, 2) AS DECIMAL(18,2)) AS retention_pct
FROM orders JOIN firsts USING (customer_id) JOIN sizes USING (first)
GROUP BY first, month, cohort_size
