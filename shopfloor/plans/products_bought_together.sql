-- products_bought_together: DuckDB statement of what the query returns, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_lines JOIN cur USING (order_id)
    WHERE order_status = 4 AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
counts AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both::DOUBLE * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b, n
WHERE orders_both >= n / 50000
