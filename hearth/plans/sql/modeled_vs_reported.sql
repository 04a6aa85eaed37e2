-- Pairwise Pearson correlation of modeled scores, encoded flags and raw purchases per subject.
WITH v AS (
    SELECT CASE WHEN F16383 = 0 THEN 50.0 ELSE CAST(F16383 AS DOUBLE) END AS F16383,
           CASE WHEN F4873 = 'Y' THEN 1.0 WHEN F4873 = 'U' THEN 0.0 ELSE 0.5 END AS F4873,
           CASE WHEN F8867 = 'Y' THEN 1.0 WHEN F8867 = 'U' THEN 0.0 ELSE 0.5 END AS F8867,
           CAST(F1009 AS DOUBLE) AS F1009,
           CASE WHEN F14815 = 0 THEN 50.0 ELSE CAST(F14815 AS DOUBLE) END AS F14815,
           CAST(F9013 AS DOUBLE) AS F9013
    FROM consumer_hh
)
SELECT 'photography' AS subject, 'F16383' AS col_a, 'F4873' AS col_b, CAST(count(F16383 + F4873) AS BIGINT) AS n, corr(F16383, F4873) AS corr FROM v
UNION ALL SELECT 'photography', 'F16383', 'F8867', CAST(count(F16383 + F8867) AS BIGINT), corr(F16383, F8867) FROM v
UNION ALL SELECT 'photography', 'F16383', 'F1009', CAST(count(F16383 + F1009) AS BIGINT), corr(F16383, F1009) FROM v
UNION ALL SELECT 'photography', 'F4873', 'F8867', CAST(count(F4873 + F8867) AS BIGINT), corr(F4873, F8867) FROM v
UNION ALL SELECT 'photography', 'F4873', 'F1009', CAST(count(F4873 + F1009) AS BIGINT), corr(F4873, F1009) FROM v
UNION ALL SELECT 'photography', 'F8867', 'F1009', CAST(count(F8867 + F1009) AS BIGINT), corr(F8867, F1009) FROM v
UNION ALL SELECT 'video_game', 'F14815', 'F9013', CAST(count(F14815 + F9013) AS BIGINT), corr(F14815, F9013) FROM v
