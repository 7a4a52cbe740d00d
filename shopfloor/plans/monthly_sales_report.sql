-- monthly_sales_report: DuckDB statement of what the query returns, over the raw tables.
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
        sum(CASE WHEN order_status = 3 THEN amount END) AS l,
        count(CASE WHEN order_status = 4 THEN amount END) AS valued,
        min(CASE WHEN order_status = 4 THEN amount END) AS mn,
        max(CASE WHEN order_status = 4 THEN amount END) AS mx,
        count(DISTINCT CASE WHEN order_status = 4 THEN order_id END) AS completed_orders,
        count(DISTINCT CASE WHEN order_status = 3 THEN order_id END) AS lost_orders,
        count(DISTINCT CASE WHEN is_delayed THEN order_id END) AS delayed_orders,
        count(DISTINCT CASE WHEN order_status = 4 THEN customer_id END) AS buying_customers
      FROM vo GROUP BY month),
cm AS (SELECT month, customer_id,
              count(order_status) AS known, count(CASE WHEN order_status = 3 THEN 1 END) AS rej
       FROM vo WHERE customer_id IS NOT NULL GROUP BY month, customer_id),
lc AS (SELECT month, count(*) AS lost_customers FROM cm WHERE known > 0 AND known = rej GROUP BY month),
fc AS (SELECT customer_id, min(month) AS first_month FROM vo
       WHERE order_status = 4 AND customer_id IS NOT NULL GROUP BY customer_id),
rc AS (SELECT vo.month, count(DISTINCT CASE WHEN fc.first_month < vo.month THEN vo.customer_id END) AS retained
       FROM vo LEFT JOIN fc USING (customer_id) GROUP BY vo.month),
t AS (SELECT month,
        row_number() OVER (ORDER BY month) AS rn,
        sum(c) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS s3,
        count(c) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n3
      FROM m),
y AS (SELECT month, c, sum(c) OVER (PARTITION BY year(month) ORDER BY month) AS ytd FROM m),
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
rk AS (SELECT 'manager' AS dim, month, manager AS label, sum(amount) AS amount FROM ls GROUP BY month, manager
       UNION ALL SELECT 'product', month, product, sum(amount) FROM ls GROUP BY month, product
       UNION ALL SELECT 'store', month, store, sum(amount) FROM ls GROUP BY month, store),
top AS (SELECT dim, month, label FROM (
          SELECT *, rank() OVER (PARTITION BY dim, month ORDER BY amount DESC NULLS LAST) AS r FROM rk) WHERE r = 1)
SELECT m.month,
  m.c::BIGINT AS completed_amount, m.p::BIGINT AS pending_amount, m.l::BIGINT AS lost_amount,
  CASE WHEN coalesce(m.c, 0) + coalesce(m.p, 0) > 0 AND m.l IS NOT NULL
       THEN sign(m.l) * ((200 * abs(m.l) + coalesce(m.c, 0) + coalesce(m.p, 0))
                         // (2 * (coalesce(m.c, 0) + coalesce(m.p, 0)))) / 100.0 END::DOUBLE AS lost_ratio,
  CASE WHEN t.rn > 3 AND m.c IS NOT NULL AND t.s3 IS NOT NULL AND t.s3 <> 0
       THEN sign(m.c) * sign(t.s3) * ((200 * abs(m.c * t.n3) + abs(t.s3)) // (2 * abs(t.s3))) / 100.0
  END::DOUBLE AS trailing_ratio,
  y.ytd::BIGINT AS ytd_amount,
  py.ytd::BIGINT AS prior_ytd_amount,
  CASE WHEN py.ytd > 0 AND y.ytd IS NOT NULL
       THEN sign(y.ytd) * ((200 * abs(y.ytd) + py.ytd) // (2 * py.ytd)) / 100.0 END::DOUBLE AS ytd_ratio,
  py.c::BIGINT AS prior_year_amount,
  CASE WHEN py.c > 0 AND m.c IS NOT NULL
       THEN sign(m.c) * ((200 * abs(m.c) + py.c) // (2 * py.c)) / 100.0 END::DOUBLE AS yoy_ratio,
  CASE WHEN m.valued > 0 THEN (sign(m.c) * ((2 * abs(m.c) + m.valued) // (2 * m.valued)))::BIGINT END
    AS avg_order_amount,
  m.mn::BIGINT AS min_order_amount, m.mx::BIGINT AS max_order_amount,
  m.completed_orders::BIGINT AS completed_orders, m.lost_orders::BIGINT AS lost_orders,
  m.delayed_orders::BIGINT AS delayed_orders, m.buying_customers::BIGINT AS buying_customers,
  coalesce(lc.lost_customers, 0)::BIGINT AS lost_customers,
  coalesce(rc.retained, 0)::BIGINT AS retained_customers,
  a.label AS top_manager, b.label AS top_product, s.label AS top_store
FROM m
JOIN t USING (month)
JOIN y USING (month)
LEFT JOIN y py ON year(py.month) = year(m.month) - 1 AND month(py.month) = month(m.month)
LEFT JOIN lc ON lc.month = m.month
LEFT JOIN rc ON rc.month = m.month
LEFT JOIN top a ON a.month = m.month AND a.dim = 'manager'
LEFT JOIN top b ON b.month = m.month AND b.dim = 'product'
LEFT JOIN top s ON s.month = m.month AND s.dim = 'store'
