-- daily_store_sales: DuckDB statement of what the query returns, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
lines AS (
    SELECT order_id, item_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(list_price) AS list_price, any_value(discount) AS discount
    FROM order_lines GROUP BY order_id, item_id),
ls AS (SELECT order_id, sum(list_price * quantity * (1 - discount)) AS s FROM lines GROUP BY order_id),
daily AS (
  SELECT c.order_date AS date, st.store_name AS store,
         round(sum(ls.s), 0)::BIGINT AS amount,
         round(sum(CASE WHEN c.order_status = 4 THEN ls.s END), 0)::BIGINT AS completed_amount
  FROM cur c LEFT JOIN ls USING (order_id) LEFT JOIN stores st ON st.store_id = c.store_id
  GROUP BY c.order_date, st.store_name)
SELECT date, store, amount, completed_amount FROM daily
