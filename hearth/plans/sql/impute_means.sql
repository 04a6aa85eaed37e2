-- Mean-imputation fill value and filled-cell count of every numeric column except hh_id.
WITH numeric AS (
    SELECT column_name FROM information_schema.columns
    WHERE table_name = 'consumer_hh' AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND column_name <> 'hh_id'
),
marked AS (SELECT coalesce(COLUMNS(* EXCLUDE (hh_id))::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
stats AS (
    SELECT c.column_name,
           avg(CASE WHEN c.value NOT IN ('<null>', 'nan') THEN TRY_CAST(c.value AS DOUBLE) END) AS fill_value,
           CAST(count(*) FILTER (WHERE c.value IN ('<null>', 'nan')) AS BIGINT) AS n_filled
    FROM cells c JOIN numeric n ON n.column_name = c.column_name
    GROUP BY c.column_name
)
SELECT column_name, fill_value, n_filled FROM stats WHERE fill_value IS NOT NULL
