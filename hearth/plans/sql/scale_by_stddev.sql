-- Lifestyle scores (0 as 50) divided by their column's population standard deviation, in dictionary line order.
WITH lifestyle AS (
    SELECT v.column_name, v.line_no
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle' AND i.data_type = 'INTEGER'
),
numbered AS (
    SELECT row_number() OVER () AS _rid, hh_id AS _hh, src_file AS _file,
           coalesce(COLUMNS(* EXCLUDE (hh_id, src_file))::VARCHAR, '<null>')
    FROM consumer_hh
),
cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (_rid, _hh, _file)) INTO NAME column_name VALUE value),
scores AS (
    SELECT c._rid, c._hh, c._file, l.line_no,
           CASE WHEN c.value = '<null>' THEN NULL WHEN c.value = '0' THEN 50.0 ELSE CAST(c.value AS DOUBLE) END AS x
    FROM cells c JOIN lifestyle l ON l.column_name = c.column_name
),
sd AS (SELECT line_no, stddev_pop(x) AS s FROM scores GROUP BY line_no)
SELECT s._hh AS hh_id, s._file AS src_file,
       list(CASE WHEN sd.s > 0 THEN s.x / sd.s END ORDER BY s.line_no) AS scaled
FROM scores s JOIN sd ON sd.line_no = s.line_no
GROUP BY s._rid, s._hh, s._file
