-- Numeric or categorical by the mean of each column's numeric readings (loc excluded).
WITH marked AS (SELECT coalesce(COLUMNS(* EXCLUDE (loc))::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
typed AS (
    SELECT c.column_name, i.ordinal_position, i.data_type,
           CASE WHEN c.value = '<null>' THEN NULL
                WHEN i.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN TRY_CAST(c.value AS DOUBLE)
                WHEN regexp_full_match(trim(c.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(c.value) AS DOUBLE)
           END AS x
    FROM cells c JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = c.column_name
)
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, avg(x) AS mean,
       CASE WHEN avg(x) IS NULL OR avg(x) = 0 THEN 'categorical' ELSE 'numeric' END AS role
FROM typed GROUP BY column_name, ordinal_position
