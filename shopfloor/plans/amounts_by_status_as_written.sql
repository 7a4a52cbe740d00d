-- amounts_by_status_as_written: DuckDB statement of what the query returns, over the raw tables.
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
prev AS (
  SELECT o.order_id, count(p.order_id) AS k
  FROM vo o JOIN vo p
    ON p.customer_id = o.customer_id AND p.order_status = 4 AND o.order_id <> 3
   AND (year(p.order_date) * 12 + month(p.order_date)) < (year(o.order_date) * 12 + month(o.order_date))
  GROUP BY o.order_id),
w AS (SELECT vo.*, greatest(1, coalesce(prev.k, 0)) AS w FROM vo LEFT JOIN prev USING (order_id))
SELECT month,
  sum(CASE WHEN order_status = 4 THEN amount * w END)::BIGINT AS completed_amount,
  sum(CASE WHEN order_status IN (1, 2) THEN amount * w END)::BIGINT AS pending_amount,
  sum(CASE WHEN order_status = 3 THEN amount * w END)::BIGINT AS lost_amount
FROM w GROUP BY month
