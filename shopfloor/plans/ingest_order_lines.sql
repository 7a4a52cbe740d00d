-- ingest_order_lines: DuckDB statement of what the query returns, over the raw tables.
WITH
lines AS (
    SELECT order_id, item_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(list_price) AS list_price, any_value(discount) AS discount
    FROM order_lines GROUP BY order_id, item_id)
SELECT *, (list_price * quantity * (1 - discount))::DECIMAL(27,4) AS line_amount FROM lines
WHERE product_id IS NOT NULL AND list_price IS NOT NULL AND discount IS NOT NULL AND quantity > 0
  AND discount BETWEEN 0 AND 1 AND order_id IN (SELECT order_id FROM store_orders)
