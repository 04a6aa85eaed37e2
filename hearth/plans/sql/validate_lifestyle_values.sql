-- Lifestyle cells outside their code domain: scores must be 0-99 (null is a
-- violation), flags exactly 'Y', 'U' or null. One row per offending cell.
WITH lifestyle AS (
    SELECT v.column_name, i.data_type
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle'
),
marked AS (SELECT hh_id AS _hh, src_file AS _file, coalesce(COLUMNS(* EXCLUDE (hh_id, src_file))::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(* EXCLUDE (_hh, _file)) INTO NAME column_name VALUE value)
SELECT c._hh AS hh_id, c._file AS src_file, c.column_name,
       CASE WHEN c.value = '<null>' THEN NULL ELSE c.value END AS value
FROM cells c JOIN lifestyle l ON l.column_name = c.column_name
WHERE (l.data_type = 'INTEGER' AND (c.value = '<null>' OR TRY_CAST(c.value AS BIGINT) < 0 OR TRY_CAST(c.value AS BIGINT) > 99))
   OR (l.data_type = 'VARCHAR' AND c.value <> '<null>' AND c.value NOT IN ('Y', 'U'))
