-- ingest_order_feed: DuckDB statement of what the query returns, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1)
SELECT * FROM cur WHERE order_status IN (1, 2, 3, 4)
