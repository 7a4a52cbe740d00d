-- gap_clone_orders: DuckDB statement of what the query returns, over the raw tables.
WITH
cal AS (
    SELECT d::DATE AS date, dayname(d::DATE) AS weekday_name,
           d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY) g(d)),
cal2 AS (SELECT *, isodow(date) < 6 AND NOT is_holiday AS is_working FROM cal),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
nw AS (SELECT date, row_number() OVER (ORDER BY date) AS ordinal FROM (
         SELECT DISTINCT s.order_date AS date FROM store_orders s JOIN cal2 c ON c.date = s.order_date
         WHERE NOT c.is_working)),
wd AS (SELECT date, row_number() OVER (ORDER BY date) AS ordinal FROM cal2 WHERE is_working),
map AS (SELECT nw.date AS from_date, wd.date AS to_date FROM nw LEFT JOIN wd USING (ordinal)),
red AS (SELECT cur.order_id, cur.customer_id, cur.order_status,
               coalesce(map.to_date, cur.order_date) AS order_date, cur.required_date,
               cur.shipped_date, cur.store_id, cur.staff_id
        FROM cur LEFT JOIN map ON map.from_date = cur.order_date),
gaps AS (SELECT date, row_number() OVER (ORDER BY date) AS ordinal FROM (
           SELECT date FROM cal2 WHERE is_working AND date NOT IN (SELECT order_date FROM red WHERE order_date IS NOT NULL))),
od AS (SELECT date, row_number() OVER (ORDER BY date) AS ordinal FROM (
           SELECT DISTINCT order_date AS date FROM red WHERE order_date IS NOT NULL)),
clones AS (SELECT red.order_id, red.customer_id, red.order_status, gaps.date AS order_date,
                  red.required_date, red.shipped_date, red.store_id, red.staff_id, od.date AS source_date
           FROM gaps JOIN od USING (ordinal) JOIN red ON red.order_date = od.date)
SELECT * FROM clones
