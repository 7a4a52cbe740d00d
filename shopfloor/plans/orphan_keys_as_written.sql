-- orphan_keys_as_written: DuckDB statement of what the query returns, over the raw tables.
SELECT 'customer' AS rule, coalesce((SELECT count(DISTINCT customer_id) FROM store_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers)), 0)::BIGINT AS violations
UNION ALL
SELECT 'staff' AS rule, coalesce((SELECT count(DISTINCT staff_id) FROM store_orders WHERE staff_id NOT IN (SELECT staff_id FROM staffs)), 0)::BIGINT AS violations
UNION ALL
SELECT 'store' AS rule, coalesce((SELECT count(DISTINCT store_id) FROM store_orders WHERE store_id NOT IN (SELECT store_id FROM stores)), 0)::BIGINT AS violations
UNION ALL
SELECT 'order_lines' AS rule, coalesce((SELECT count(DISTINCT order_id) FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM order_lines)), 0)::BIGINT AS violations
