-- Part files of the export folder with their row counts.
SELECT CAST(substr(f.name, 6, 5) AS INTEGER) AS part_no, f.name, f.size, f.modification_time,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM export_files f
LEFT JOIN (SELECT src_file, count(*) AS n FROM consumer_hh GROUP BY src_file) c ON c.src_file = f.name
WHERE f.name LIKE 'part-%'
