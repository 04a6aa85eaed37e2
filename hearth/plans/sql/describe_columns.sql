-- Count, mean, sample stddev, min and max of every household column.
WITH marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
typed AS (
    SELECT c.column_name, i.data_type, CASE WHEN c.value = '<null>' THEN NULL ELSE c.value END AS v
    FROM cells c JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = c.column_name
)
SELECT column_name,
       CAST(count(v) AS BIGINT) AS n,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN avg(TRY_CAST(v AS DOUBLE)) END AS mean,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN stddev_samp(TRY_CAST(v AS DOUBLE)) END AS stddev,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER') THEN CAST(min(TRY_CAST(v AS BIGINT)) AS VARCHAR)
            WHEN data_type = 'DOUBLE' THEN CAST(min(TRY_CAST(v AS DOUBLE)) AS VARCHAR)
            ELSE min(v) END AS min,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER') THEN CAST(max(TRY_CAST(v AS BIGINT)) AS VARCHAR)
            WHEN data_type = 'DOUBLE' THEN CAST(max(TRY_CAST(v AS DOUBLE)) AS VARCHAR)
            ELSE max(v) END AS max
FROM typed GROUP BY column_name, data_type
