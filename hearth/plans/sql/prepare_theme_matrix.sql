-- Lifestyle scores (0 as 50) and encoded flags (Y 1, U 0, other 0.5) per record, in dictionary line order.
WITH lifestyle AS (
    SELECT v.column_name, v.line_no, i.data_type
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle'
),
numbered AS (
    SELECT row_number() OVER () AS _rid, hh_id AS _hh, src_file AS _file,
           coalesce(COLUMNS(* EXCLUDE (hh_id, src_file))::VARCHAR, '<null>')
    FROM consumer_hh
),
cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (_rid, _hh, _file)) INTO NAME column_name VALUE value)
SELECT c._hh AS hh_id, c._file AS src_file,
       list(CASE WHEN c.value = '<null>' THEN NULL WHEN c.value = '0' THEN 50.0 ELSE TRY_CAST(c.value AS DOUBLE) END
            ORDER BY l.line_no) FILTER (WHERE l.data_type = 'INTEGER') AS scores,
       list(CASE WHEN c.value = 'Y' THEN 1.0 WHEN c.value = 'U' THEN 0.0 ELSE 0.5 END
            ORDER BY l.line_no) FILTER (WHERE l.data_type = 'VARCHAR') AS flags
FROM cells c JOIN lifestyle l ON l.column_name = c.column_name
GROUP BY c._rid, c._hh, c._file
