SELECT DISTINCT id AS order_id, status FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'shipped', 'completed', 'cancelled', 'refunded')
