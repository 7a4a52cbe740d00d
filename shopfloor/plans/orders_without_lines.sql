-- orders_without_lines: DuckDB statement of what the query returns, over the raw tables.
SELECT (SELECT count(DISTINCT order_id) FROM store_orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL))::BIGINT AS violations
