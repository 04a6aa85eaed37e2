-- The supervised jobs' cleaned input.
SELECT hh_id, F14593, F3464, F3473, coalesce(F9268, 'U') AS F9268, F5558, F7504, F10710, F10952,
       CASE WHEN regexp_full_match(trim(F3926), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(F3926) AS DOUBLE) END AS F3926
FROM consumer_hh WHERE F5558 IS NOT NULL
