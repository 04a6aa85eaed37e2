-- Error of the constant lower-median spend predictor.
WITH spend AS (
    SELECT CAST(trim(F3926) AS DOUBLE) AS v FROM consumer_hh
    WHERE F5558 IS NOT NULL AND regexp_full_match(trim(F3926), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), med AS (SELECT count(*) AS n, quantile_disc(v, 0.5) AS median FROM spend)
SELECT CAST(med.n AS BIGINT) AS n, med.median, avg(abs(spend.v - med.median)) AS mae
FROM spend, med GROUP BY med.n, med.median
