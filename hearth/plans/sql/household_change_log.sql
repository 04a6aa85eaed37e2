-- Every column whose set of values differs from the household's previous export file.
WITH written AS (
    SELECT name AS src_file, max(modification_time) AS modification_time FROM export_files GROUP BY name
), texts AS (
    SELECT hh_id, src_file, CAST(COLUMNS(* EXCLUDE (hh_id, src_file, latitude, longitude)) AS VARCHAR) FROM consumer_hh
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (hh_id, src_file))))
), sets AS (
    SELECT hh_id, src_file, column_name, list(DISTINCT cell ORDER BY cell NULLS LAST) AS new_values
    FROM cells WHERE hh_id IN (SELECT hh_id FROM consumer_hh GROUP BY hh_id HAVING count(DISTINCT src_file) > 1)
    GROUP BY ALL
), compared AS (
    SELECT sets.*, lag(src_file) OVER files AS previous_file, lag(new_values) OVER files AS old_values
    FROM sets LEFT JOIN written USING (src_file)
    WINDOW files AS (PARTITION BY hh_id, column_name ORDER BY modification_time NULLS FIRST, src_file)
)
SELECT hh_id, src_file, column_name, previous_file, old_values, new_values
FROM compared WHERE previous_file IS NOT NULL AND old_values IS DISTINCT FROM new_values
