-- Null (or NaN) cells per household column. Nulls are marked before the
-- unpivot so that no cell is dropped.
WITH marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, CAST(count(*) FILTER (WHERE value = '<null>' OR value = 'nan') AS BIGINT) AS null_count
FROM cells GROUP BY column_name
