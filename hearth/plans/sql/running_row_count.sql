-- Row total after each default part is added, in list order.
WITH steps(step, part_no) AS (VALUES (1, 10), (2, 100), (3, 130), (4, 190), (5, 350), (6, 380)),
counts AS (SELECT CAST(substr(src_file, 6, 5) AS INTEGER) AS part_no, count(*) AS part_rows FROM consumer_hh GROUP BY 1)
SELECT CAST(s.step AS INTEGER) AS step, CAST(s.part_no AS INTEGER) AS part_no,
       CAST(coalesce(c.part_rows, 0) AS BIGINT) AS part_rows,
       CAST(sum(coalesce(c.part_rows, 0)) OVER (ORDER BY s.step) AS BIGINT) AS total_rows
FROM steps s LEFT JOIN counts c ON c.part_no = s.part_no
