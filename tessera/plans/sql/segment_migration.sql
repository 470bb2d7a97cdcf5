WITH o AS (
    SELECT DISTINCT id, customer_id, date_trunc('month', order_date) AS month FROM raw_orders JOIN (SELECT id AS customer_id FROM raw_customers) USING (customer_id)
), m AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM o
), n AS (
    SELECT m.month, c.id, count(o.id) FILTER (o.month < m.month) AS before, count(o.id) FILTER (o.month <= m.month) AS after
    FROM m CROSS JOIN raw_customers c LEFT JOIN o ON o.customer_id = c.id GROUP BY ALL
), s AS (
    SELECT month, CASE WHEN before >= 10 THEN 'VIP' WHEN before >= 5 THEN 'Loyal' WHEN before >= 2 THEN 'Regular' WHEN before = 1 THEN 'One-time' ELSE 'New' END AS from_segment,
           CASE WHEN after >= 10 THEN 'VIP' WHEN after >= 5 THEN 'Loyal' WHEN after >= 2 THEN 'Regular' WHEN after = 1 THEN 'One-time' ELSE 'New' END AS to_segment
    FROM n
)
SELECT strftime(month, '%Y-%m') AS month, from_segment, to_segment, count(*) AS customers FROM s GROUP BY ALL
