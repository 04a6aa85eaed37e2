-- Rows of the default export parts, with their part number in front.
SELECT CAST(substr(src_file, 6, 5) AS INTEGER) AS part_no, *
FROM consumer_hh
WHERE CAST(substr(src_file, 6, 5) AS INTEGER) IN (10, 100, 130, 190, 350, 380)
