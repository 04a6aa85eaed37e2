-- Pearson correlation of every ordered pair of lifestyle flags encoded Y = 1, U = 0, anything else 0.5.
WITH flags AS (
    SELECT v.column_name
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle' AND i.data_type = 'VARCHAR'
),
numbered AS (SELECT row_number() OVER () AS _rid, coalesce(COLUMNS(* EXCLUDE (hh_id))::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (_rid)) INTO NAME column_name VALUE value),
encoded AS (
    SELECT c._rid, c.column_name, CASE WHEN c.value = 'Y' THEN 1.0 WHEN c.value = 'U' THEN 0.0 ELSE 0.5 END AS x
    FROM cells c JOIN flags f ON f.column_name = c.column_name
)
SELECT a.column_name AS col_a, b.column_name AS col_b,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS corr
FROM encoded a JOIN encoded b ON a._rid = b._rid
GROUP BY a.column_name, b.column_name
