-- orphan_store_keys: DuckDB statement of what the query returns, over the raw tables.
SELECT (SELECT count(DISTINCT store_id) FROM store_orders WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))::BIGINT AS violations
