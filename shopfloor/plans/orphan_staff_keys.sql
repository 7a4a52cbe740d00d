-- orphan_staff_keys: DuckDB statement of what the query returns, over the raw tables.
SELECT (SELECT count(DISTINCT staff_id) FROM store_orders WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staffs WHERE staff_id IS NOT NULL))::BIGINT AS violations
