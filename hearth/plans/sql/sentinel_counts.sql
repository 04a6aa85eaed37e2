-- Lifestyle cells holding 0 (scores) or exactly 'Y' / 'U' (flags), per column and in total.
WITH lifestyle AS (
    SELECT v.column_name, i.data_type
    FROM verticals v JOIN information_schema.columns i ON i.table_name = 'consumer_hh' AND i.column_name = v.column_name
    WHERE lower(v.vertical) = 'lifestyle'
),
marked AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '<null>') FROM consumer_hh),
cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value),
per AS (
    SELECT c.column_name, '0' AS token, count(*) FILTER (WHERE c.value = '0') AS n
    FROM cells c JOIN lifestyle l ON l.column_name = c.column_name AND l.data_type = 'INTEGER' GROUP BY c.column_name
    UNION ALL
    SELECT c.column_name, 'Y', count(*) FILTER (WHERE c.value = 'Y')
    FROM cells c JOIN lifestyle l ON l.column_name = c.column_name AND l.data_type = 'VARCHAR' GROUP BY c.column_name
    UNION ALL
    SELECT c.column_name, 'U', count(*) FILTER (WHERE c.value = 'U')
    FROM cells c JOIN lifestyle l ON l.column_name = c.column_name AND l.data_type = 'VARCHAR' GROUP BY c.column_name
),
both_levels AS (SELECT * FROM per UNION ALL SELECT '*', token, sum(n) FROM per GROUP BY token)
SELECT column_name, token, CAST(n AS BIGINT) AS n, n / (SELECT count(*) FROM consumer_hh) AS share FROM both_levels
