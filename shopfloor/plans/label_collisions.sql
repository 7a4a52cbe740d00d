-- label_collisions: DuckDB statement of what the query returns, over the raw tables.
WITH
n AS (
    SELECT 'store' AS dimension, store_id AS id, coalesce(store_name, '') AS a, ' (' AS b, coalesce(state, '') AS c, ')' AS d FROM stores
    UNION ALL SELECT 'brand', brand_id, brand_name, '', '', '' FROM brands WHERE brand_name IS NOT NULL
    UNION ALL SELECT 'product', product_id, coalesce(product_name, ''), ' (', coalesce(brand_name, ''), ')'
    FROM products LEFT JOIN brands USING (brand_id)
    UNION ALL SELECT 'staff', staff_id, coalesce(first_name, ''), ' ', coalesce(last_name, ''), '' FROM staffs),
k AS (SELECT dimension, id, a || b || c || d AS label, lower(trim(trim(a) || b || trim(c) || d)) AS normalized FROM n),
pl AS (SELECT dimension, normalized, label, count(DISTINCT id) AS ids FROM k GROUP BY ALL),
g AS (SELECT dimension, normalized, count(*) AS variants, sum(ids) AS group_ids FROM pl GROUP BY ALL)
SELECT pl.dimension, pl.normalized, pl.label, pl.ids::BIGINT AS ids, g.variants::BIGINT AS variants
FROM pl JOIN g USING (dimension, normalized) WHERE g.group_ids > 1
