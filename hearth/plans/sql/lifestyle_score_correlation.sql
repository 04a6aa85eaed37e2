-- Pearson correlation of every ordered pair of lifestyle scores (0 as 50) over rows where both are present.
WITH lifestyle AS (
    SELECT v.column_name
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle' AND i.data_type = 'INTEGER'
),
numbered AS (SELECT row_number() OVER () AS _rid, coalesce(COLUMNS(* EXCLUDE (hh_id))::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (_rid)) INTO NAME column_name VALUE value),
scores AS (
    SELECT c._rid, c.column_name,
           CASE WHEN c.value = '<null>' THEN NULL WHEN c.value = '0' THEN 50.0 ELSE CAST(c.value AS DOUBLE) END AS x
    FROM cells c JOIN lifestyle m ON m.column_name = c.column_name
)
SELECT a.column_name AS col_a, b.column_name AS col_b, CAST(count(a.x + b.x) AS BIGINT) AS n,
       CASE WHEN count(a.x + b.x) >= 2 AND var_pop(a.x) FILTER (WHERE b.x IS NOT NULL) > 0
                 AND var_pop(b.x) FILTER (WHERE a.x IS NOT NULL) > 0
            THEN corr(a.x, b.x) END AS corr
FROM scores a JOIN scores b ON a._rid = b._rid
GROUP BY a.column_name, b.column_name
