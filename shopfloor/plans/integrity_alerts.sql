-- integrity_alerts: DuckDB statement of what the query returns, over the raw tables.
SELECT rule, violations, 'data-team@example.invalid' AS recipients, 'Data Inconsistencies Found' AS subject,
  format('Integrity rule ''{}'' failed with {} violations.', rule, violations) AS body FROM (
SELECT 'customer' AS rule, (SELECT count(DISTINCT customer_id) FROM store_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'staff' AS rule, (SELECT count(DISTINCT staff_id) FROM store_orders WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staffs WHERE staff_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'store' AS rule, (SELECT count(DISTINCT store_id) FROM store_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))::BIGINT AS violations
UNION ALL
SELECT 'order_lines' AS rule, (SELECT count(DISTINCT order_id) FROM store_orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL))::BIGINT AS violations) WHERE violations > 0
