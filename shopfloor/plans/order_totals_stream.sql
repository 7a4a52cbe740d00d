-- order_totals_stream: DuckDB statement of the final result after the whole feed, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
lines AS (
    SELECT order_id, item_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(list_price) AS list_price, any_value(discount) AS discount
    FROM order_lines GROUP BY order_id, item_id),
amt AS (
    SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount
    FROM lines GROUP BY order_id),
vo AS (
    SELECT c.*, last_day(c.order_date) AS month, a.amount,
           coalesce(c.shipped_date > c.required_date, false) AS is_delayed
    FROM cur c LEFT JOIN amt a USING (order_id))
SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount,
       count(DISTINCT product_id)::BIGINT AS product_count
FROM lines GROUP BY order_id
