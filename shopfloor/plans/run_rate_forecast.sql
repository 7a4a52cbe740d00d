-- run_rate_forecast: DuckDB statement of what the query returns, over the raw tables.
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
           FROM gaps JOIN od USING (ordinal) JOIN red ON red.order_date = od.date),
norm AS (SELECT order_id, customer_id, order_status, order_date, store_id FROM red
         UNION ALL SELECT order_id, customer_id, order_status, order_date, store_id FROM clones),
lines AS (
    SELECT order_id, item_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(list_price) AS list_price, any_value(discount) AS discount
    FROM order_lines GROUP BY order_id, item_id),
ls AS (SELECT order_id, sum(list_price * quantity * (1 - discount)) AS s FROM lines GROUP BY order_id),
daily AS (
  SELECT c.order_date AS date, st.store_name AS store,
         round(sum(ls.s), 0)::BIGINT AS amount,
         round(sum(CASE WHEN c.order_status = 4 THEN ls.s END), 0)::BIGINT AS completed_amount
  FROM norm c LEFT JOIN ls USING (order_id) LEFT JOIN stores st ON st.store_id = c.store_id
  GROUP BY c.order_date, st.store_name),
ptd AS (SELECT date, store, completed_amount,
  sum(completed_amount) OVER (PARTITION BY store, date_trunc('month', date) ORDER BY date)::BIGINT AS mtd,
  sum(completed_amount) OVER (PARTITION BY store, year(date) ORDER BY date)::BIGINT AS ytd
  FROM daily WHERE date < DATE '2017-05-15'),
snap AS (SELECT store, date AS as_of_date, mtd, ytd FROM ptd
         WHERE date = (SELECT max(date) FROM ptd p2 WHERE p2.store IS NOT DISTINCT FROM ptd.store)),
fcal AS (
    SELECT d::DATE AS date, dayname(d::DATE) AS weekday_name,
           d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) g(d)),
fcal2 AS (SELECT *, isodow(date) < 6 AND NOT is_holiday AS is_working FROM fcal),
p AS (SELECT date, is_working::INT AS w, date_trunc('month', date) AS m, year(date) AS y FROM fcal2),
prog AS (SELECT date,
  sum(w) OVER (PARTITION BY m ORDER BY date) AS me,
  sum(w) OVER (PARTITION BY m) - sum(w) OVER (PARTITION BY m ORDER BY date) AS mr,
  sum(w) OVER (PARTITION BY y ORDER BY date) AS ye,
  sum(w) OVER (PARTITION BY y) - sum(w) OVER (PARTITION BY y ORDER BY date) AS yr FROM p)
SELECT s.as_of_date, s.store,
  s.mtd::BIGINT AS month_actual, (CASE WHEN s.mtd IS NOT NULL AND me > 0 THEN sign(s.mtd) * ((2 * abs(s.mtd) * mr + me) // (2 * me)) END)::BIGINT AS month_run_rate,
  (s.mtd + CASE WHEN s.mtd IS NOT NULL AND me > 0 THEN sign(s.mtd) * ((2 * abs(s.mtd) * mr + me) // (2 * me)) END)::BIGINT AS month_forecast,
  s.ytd::BIGINT AS year_actual, (CASE WHEN s.ytd IS NOT NULL AND ye > 0 THEN sign(s.ytd) * ((2 * abs(s.ytd) * yr + ye) // (2 * ye)) END)::BIGINT AS year_run_rate,
  (s.ytd + CASE WHEN s.ytd IS NOT NULL AND ye > 0 THEN sign(s.ytd) * ((2 * abs(s.ytd) * yr + ye) // (2 * ye)) END)::BIGINT AS year_forecast
FROM snap s LEFT JOIN prog ON prog.date = s.as_of_date
