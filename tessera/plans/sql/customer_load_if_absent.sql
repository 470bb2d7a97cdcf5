SELECT * FROM raw_customers
UNION ALL
SELECT id, first_name, last_name, email, phone, address, city, state, zip_code, country, created_at, updated_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extracted_at) AS rn
  FROM (SELECT DISTINCT * FROM customer_extracts)
) WHERE rn = 1 AND id NOT IN (SELECT id FROM raw_customers)
