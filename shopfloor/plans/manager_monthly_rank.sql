-- manager_monthly_rank: DuckDB statement of what the query returns, over the raw tables.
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
ls AS (
  SELECT last_day(c.order_date) AS month,
         coalesce(st.first_name, '') || ' ' || coalesce(st.last_name, '') AS manager,
         coalesce(sr.store_name, '') || ' (' || coalesce(sr.state, '') || ')' AS store,
         coalesce(p.product_name, '') || ' (' || coalesce(b.brand_name, '') || ')' AS product,
         round(sum(l.list_price * l.quantity * (1 - l.discount)), 0)::BIGINT AS amount
  FROM cur c
  LEFT JOIN lines l ON l.order_id = c.order_id
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN brands b ON b.brand_id = p.brand_id
  LEFT JOIN staffs st ON st.staff_id = c.staff_id
  LEFT JOIN stores sr ON sr.store_id = c.store_id
  WHERE c.order_status = 4
  GROUP BY ALL),
t AS (SELECT month, manager, sum(amount)::BIGINT AS amount FROM ls GROUP BY month, manager)
SELECT month, manager, amount, rank() OVER (PARTITION BY month ORDER BY amount DESC NULLS LAST)::BIGINT AS rank FROM t
