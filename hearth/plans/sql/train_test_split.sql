-- Seeded 70/30 side per household from the first 32 bits of md5('42:hh_id').
SELECT hh_id, src_file,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(hh_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS side
FROM consumer_hh
