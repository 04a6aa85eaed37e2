-- Photography score (0 as 50) against the encoded photography flag.
SELECT CAST(CASE WHEN F16383 = 0 THEN 50 ELSE F16383 END AS INTEGER) AS score,
       CASE WHEN F4873 = 'Y' THEN 1.0 WHEN F4873 = 'U' THEN 0.0 ELSE 0.5 END AS flag,
       CAST(count(*) AS BIGINT) AS n
FROM consumer_hh GROUP BY 1, 2
