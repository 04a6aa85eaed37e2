-- Households held by two or more records, with copies, files and distinct versions.
WITH fp AS (
    SELECT h.hh_id, h.src_file, md5(CAST(s AS VARCHAR)) AS fingerprint
    FROM consumer_hh h, LATERAL (SELECT h.* EXCLUDE (src_file)) s
)
SELECT hh_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT src_file) AS BIGINT) AS n_files,
       CAST(count(DISTINCT fingerprint) AS BIGINT) AS n_versions
FROM fp GROUP BY hh_id HAVING count(*) >= 2
