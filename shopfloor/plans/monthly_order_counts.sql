-- monthly_order_counts: DuckDB statement of what the query returns, over the raw tables.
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
cm AS (SELECT month, customer_id,
              count(order_status) AS known, count(CASE WHEN order_status = 3 THEN 1 END) AS rej
       FROM vo WHERE customer_id IS NOT NULL GROUP BY month, customer_id),
lc AS (SELECT month, count(*) AS lost_customers FROM cm WHERE known > 0 AND known = rej GROUP BY month)
SELECT m.month, m.completed_orders, m.lost_orders, m.delayed_orders, m.buying_customers,
       coalesce(lc.lost_customers, 0)::BIGINT AS lost_customers
FROM (SELECT month,
        count(DISTINCT CASE WHEN order_status = 4 THEN order_id END)::BIGINT AS completed_orders,
        count(DISTINCT CASE WHEN order_status = 3 THEN order_id END)::BIGINT AS lost_orders,
        count(DISTINCT CASE WHEN is_delayed THEN order_id END)::BIGINT AS delayed_orders,
        count(DISTINCT CASE WHEN order_status = 4 THEN customer_id END)::BIGINT AS buying_customers
      FROM vo GROUP BY month) m LEFT JOIN lc USING (month)
