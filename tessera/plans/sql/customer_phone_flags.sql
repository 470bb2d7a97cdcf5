SELECT id AS customer_id, phone, regexp_full_match(phone, '[0-9]{3}-[0-9]{4}') AS is_valid_phone FROM raw_customers
