-- clock_day_signatures: DuckDB statement of what the query returns, over the raw tables.
WITH
e AS (
    SELECT entry_date AS date, person_id, entry_time AS time,
           regexp_extract(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$', 1)::INT AS h, regexp_extract(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$', 2)::INT AS m,
           replace(entry_time, ':', '') AS tok, last_day(entry_date) AS month
    FROM clock_entries
    WHERE entry_date IS NOT NULL AND person_id IS NOT NULL AND entry_time IS NOT NULL
      AND regexp_matches(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$')),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY person_id, date ORDER BY h, m, time) AS position,
           count(*) OVER (PARTITION BY person_id, date) AS day_size
    FROM e),
sig AS (SELECT person_id, date, list(tok ORDER BY h, m, time) AS signature FROM e GROUP BY person_id, date),
s AS (SELECT pos.*, sig.signature FROM pos JOIN sig USING (person_id, date)),
g AS (SELECT *, dense_rank() OVER (PARTITION BY person_id, month, signature ORDER BY date) AS day_rank FROM s),
g2 AS (SELECT *, max(day_rank) OVER (PARTITION BY person_id, month, signature) AS group_size,
              dense_rank() OVER (PARTITION BY person_id, month ORDER BY signature) AS group_no FROM g),
kept AS (SELECT * EXCLUDE (group_no),
                dense_rank() OVER (PARTITION BY person_id, month ORDER BY signature) AS group_no
         FROM g2 WHERE group_size >= 3)
SELECT person_id, date, signature, len(signature)::BIGINT AS day_size FROM sig
