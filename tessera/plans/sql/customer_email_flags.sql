SELECT id AS customer_id, email, regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS is_valid_email FROM raw_customers
