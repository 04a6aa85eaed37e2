-- Per lower-cased theme: listed columns, missing (null or NaN) cells, and whether any exist.
WITH marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
nulls AS (
    SELECT column_name, count(*) FILTER (WHERE value = '<null>' OR value = 'nan') AS m FROM cells GROUP BY column_name
)
SELECT lower(v.vertical) AS vertical,
       CAST(count(*) AS INTEGER) AS n_columns,
       CAST(coalesce(sum(n.m), 0) AS BIGINT) AS missing_cells,
       coalesce(sum(n.m), 0) > 0 AS any_missing
FROM verticals v LEFT JOIN nulls n ON n.column_name = v.column_name
GROUP BY 1
