-- One profile row per household column: type, nulls, sentinels, classes and bounds.
WITH marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
typed AS (
    SELECT c.column_name, i.data_type, CASE WHEN c.value = '<null>' THEN NULL ELSE c.value END AS v
    FROM cells c JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = c.column_name
)
SELECT column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v IS NULL OR v = 'nan') AS BIGINT) AS null_count,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE')
            THEN CAST(count(*) FILTER (WHERE TRY_CAST(v AS DOUBLE) = 0) AS BIGINT) END AS zero_count,
       CASE WHEN data_type = 'VARCHAR' THEN CAST(count(*) FILTER (WHERE v = 'Y') AS BIGINT) END AS y_count,
       CASE WHEN data_type = 'VARCHAR' THEN CAST(count(*) FILTER (WHERE v = 'U') AS BIGINT) END AS u_count,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER') THEN CAST(min(TRY_CAST(v AS BIGINT)) AS VARCHAR)
            WHEN data_type = 'DOUBLE' THEN CAST(min(TRY_CAST(v AS DOUBLE)) AS VARCHAR)
            ELSE min(v) END AS min,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER') THEN CAST(max(TRY_CAST(v AS BIGINT)) AS VARCHAR)
            WHEN data_type = 'DOUBLE' THEN CAST(max(TRY_CAST(v AS DOUBLE)) AS VARCHAR)
            ELSE max(v) END AS max
FROM typed GROUP BY column_name, data_type
