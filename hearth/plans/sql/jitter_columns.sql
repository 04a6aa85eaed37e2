-- Photography codes plus offsets and seeded noise in [-0.05, 0.05).
WITH u AS (
    SELECT *,
        CAST(('0x' || substr(md5('7:' || CAST(hh_id AS VARCHAR) || ':' || src_file || ':F4873'), 1, 8)) AS BIGINT) / 4294967296.0 AS u1,
        CAST(('0x' || substr(md5('7:' || CAST(hh_id AS VARCHAR) || ':' || src_file || ':F1009'), 1, 8)) AS BIGINT) / 4294967296.0 AS u2,
        CAST(('0x' || substr(md5('7:' || CAST(hh_id AS VARCHAR) || ':' || src_file || ':F8867'), 1, 8)) AS BIGINT) / 4294967296.0 AS u3
    FROM consumer_hh
)
SELECT hh_id, src_file,
       CASE WHEN F4873 = 'Y' THEN 1.0 WHEN F4873 = 'U' THEN 0.0 ELSE 0.5 END + 0.0 + (u1 - 0.5) * 0.1 AS f4873_j,
       CAST(F1009 AS DOUBLE) + 0.05 + (u2 - 0.5) * 0.1 AS f1009_j,
       CASE WHEN F8867 = 'Y' THEN 1.0 WHEN F8867 = 'U' THEN 0.0 ELSE 0.5 END - 0.05 + (u3 - 0.5) * 0.1 AS f8867_j
FROM u
