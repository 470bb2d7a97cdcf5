SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(line_total) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM raw_order_items) WHERE created_at IS NOT NULL GROUP BY 1
