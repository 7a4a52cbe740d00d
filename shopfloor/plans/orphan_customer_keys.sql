-- orphan_customer_keys: DuckDB statement of what the query returns, over the raw tables.
SELECT (SELECT count(DISTINCT customer_id) FROM store_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))::BIGINT AS violations
