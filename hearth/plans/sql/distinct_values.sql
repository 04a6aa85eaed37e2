-- Frequency of every value (null included) of the model's coded columns.
WITH marked AS (
    SELECT coalesce(COLUMNS(*), '<null>')
    FROM (SELECT F14593, F9268, CAST(F5558 AS VARCHAR) AS F5558, F7504, F10710, F10952, F3471 FROM consumer_hh)
), cells AS (UNPIVOT marked ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, CASE WHEN value = '<null>' THEN NULL ELSE value END AS value, CAST(count(*) AS BIGINT) AS n
FROM cells GROUP BY 1, 2
