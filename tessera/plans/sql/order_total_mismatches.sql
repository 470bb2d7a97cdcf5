SELECT o.id AS order_id, o.total_amount AS order_total, s.calculated_total,
       CAST(abs(o.total_amount - s.calculated_total) AS DECIMAL(18,2)) AS difference
FROM (SELECT DISTINCT id, total_amount FROM raw_orders) o
JOIN (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(18,2)) AS calculated_total
      FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id) s ON s.order_id = o.id
WHERE abs(o.total_amount - s.calculated_total) > 0.01
