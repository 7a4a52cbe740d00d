-- brand_monthly_revenue_rank: DuckDB statement of what the query returns, over the raw tables.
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
b AS (SELECT last_day(c.order_date) AS month, p.brand_id,
        round(sum(l.list_price * l.quantity * (1 - l.discount)), 0)::BIGINT AS amount
      FROM cur c JOIN lines l ON l.order_id = c.order_id
      LEFT JOIN products p ON p.product_id = l.product_id
      WHERE c.order_status = 4 GROUP BY ALL)
SELECT b.month, b.brand_id, br.brand_name, b.amount,
       rank() OVER (PARTITION BY b.month ORDER BY b.amount DESC NULLS LAST)::BIGINT AS rank
FROM b LEFT JOIN brands br ON br.brand_id = b.brand_id
