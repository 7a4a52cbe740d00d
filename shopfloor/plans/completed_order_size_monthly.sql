-- completed_order_size_monthly: DuckDB statement of what the query returns, over the raw tables.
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
    FROM cur c LEFT JOIN amt a USING (order_id)),
m AS (SELECT month, sum(CASE WHEN order_status = 4 THEN amount END) AS s,
             count(CASE WHEN order_status = 4 THEN amount END) AS c,
             min(CASE WHEN order_status = 4 THEN amount END) AS mn,
             max(CASE WHEN order_status = 4 THEN amount END) AS mx
      FROM vo GROUP BY month)
SELECT month,
  CASE WHEN c > 0 THEN (sign(s) * ((2 * abs(s) + c) // (2 * c)))::BIGINT END AS avg_amount,
  mn::BIGINT AS min_amount, mx::BIGINT AS max_amount
FROM m
