-- Category-to-index maps: most frequent first, ties by code point order.
WITH rows AS (
    SELECT coalesce(F9268, 'U') AS F9268, F7504, F10710, F10952, F14593 FROM consumer_hh WHERE F5558 IS NOT NULL
), cells AS (UNPIVOT rows ON COLUMNS(*) INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM cells WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) - 1 AS INTEGER) AS idx
FROM counts
