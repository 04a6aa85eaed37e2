-- Classes per household column, null counting as one class.
WITH marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM cells GROUP BY column_name
