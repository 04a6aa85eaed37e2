-- The first 20 household records by (hh_id, src_file).
SELECT hh_id, src_file, loc, F3753, F7504, F14592, F14593 FROM consumer_hh ORDER BY hh_id, src_file LIMIT 20
