-- staff_hierarchy_sales: DuckDB statement of what the query returns, over the raw tables.
WITH RECURSIVE
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
lines AS (SELECT DISTINCT ON (order_id, item_id) * FROM order_lines),
amt AS (
    SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount
    FROM lines GROUP BY order_id),
team AS (
    SELECT staff_id AS boss, staff_id AS member FROM staffs
    UNION
    SELECT team.boss, s.staff_id FROM team JOIN staffs s ON s.manager_id = team.member),
sold AS (
    SELECT staff_id, last_day(order_date) AS month, amount
    FROM cur LEFT JOIN amt USING (order_id) WHERE order_status = 4)
SELECT boss AS staff_id, month,
       sum(CASE WHEN boss = member THEN amount END)::BIGINT AS own_amount,
       sum(amount)::BIGINT AS team_amount
FROM team JOIN sold ON sold.staff_id = team.member
GROUP BY boss, month
