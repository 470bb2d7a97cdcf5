WITH RECURSIVE seen AS (
  SELECT DISTINCT id, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS email
  FROM (SELECT id, email FROM raw_customers UNION ALL SELECT id, email FROM customer_extracts)
), linked AS (SELECT * FROM seen WHERE contains(email, '@')
), reached AS (
  SELECT id, id AS other FROM seen
  UNION
  SELECT r.id, b.id FROM reached r JOIN linked a ON a.id = r.other JOIN linked b ON b.email = a.email
), people AS (SELECT id AS customer_id, min(other) AS person_id, COUNT(*) AS accounts FROM reached GROUP BY id
), placed AS (
  SELECT p.person_id, COUNT(DISTINCT o.id) AS person_orders
  FROM people p LEFT JOIN raw_orders o ON o.customer_id = p.customer_id GROUP BY p.person_id
)
SELECT customer_id, person_id, accounts, person_orders,
       CASE WHEN person_orders >= 10 THEN 'VIP' WHEN person_orders >= 5 THEN 'Loyal' WHEN person_orders >= 2 THEN 'Regular'
            WHEN person_orders = 1 THEN 'One-time' ELSE 'New' END AS person_segment
FROM people JOIN placed USING (person_id)
