-- Seeded 1% sample: a row is kept when md5('11:hh_id:src_file') falls below 0.01.
SELECT hh_id, src_file, F7504 FROM consumer_hh
WHERE CAST(('0x' || substr(md5('11:' || CAST(hh_id AS VARCHAR) || ':' || src_file), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
