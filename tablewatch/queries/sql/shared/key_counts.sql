-- The duplicate counts of the caller's "source", which has a column "id".
WITH versions AS (SELECT *, count(*) AS copies FROM source GROUP BY ALL),
ids AS (SELECT id, sum(copies) AS n, count(*) AS different FROM versions GROUP BY id)
SELECT CAST(coalesce(COLUMNS(*), 0) AS BIGINT)
FROM (SELECT sum(n) AS row_count, sum(different) AS distinct_rows, sum(n) FILTER (id IS NULL) AS null_keys,
             count(id) AS distinct_keys, count(id) FILTER (n > 1) AS repeated_keys,
             count(id) FILTER (different > 1) AS conflicting_keys, max(n) FILTER (id IS NOT NULL) AS max_rows_per_key
      FROM ids)
