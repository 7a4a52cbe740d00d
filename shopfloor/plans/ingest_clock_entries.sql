-- ingest_clock_entries: DuckDB statement of what the query returns, over the raw tables.
SELECT entry_date, entry_time, person_id,
  regexp_extract(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$', 1)::INT AS hour, regexp_extract(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$', 2)::INT AS minute
FROM clock_entries
WHERE entry_date IS NOT NULL AND entry_time IS NOT NULL AND person_id IS NOT NULL AND regexp_matches(entry_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$')
