-- year_over_year_sales: DuckDB statement of what the query returns, over the raw tables.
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
m AS (SELECT month,
        sum(CASE WHEN order_status = 4 THEN amount END) AS c,
        sum(CASE WHEN order_status IN (1, 2) THEN amount END) AS p,
        sum(CASE WHEN order_status = 3 THEN amount END) AS l
      FROM vo GROUP BY month),
y AS (SELECT month, c, sum(c) OVER (PARTITION BY year(month) ORDER BY month) AS ytd FROM m)
SELECT a.month, b.c::BIGINT AS prior_year_amount,
  CASE WHEN b.c > 0 AND a.c IS NOT NULL THEN sign(a.c) * ((200 * abs(a.c) + b.c) // (2 * b.c)) / 100.0 END::DOUBLE AS yoy_ratio,
  b.ytd::BIGINT AS prior_ytd_amount,
  CASE WHEN b.ytd > 0 AND a.ytd IS NOT NULL THEN sign(a.ytd) * ((200 * abs(a.ytd) + b.ytd) // (2 * b.ytd)) / 100.0 END::DOUBLE AS ytd_ratio
FROM y a LEFT JOIN y b ON year(b.month) = year(a.month) - 1 AND month(b.month) = month(a.month)
