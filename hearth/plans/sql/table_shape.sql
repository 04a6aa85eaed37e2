-- Row and column counts of the household table.
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'consumer_hh') AS INTEGER) AS n_columns
FROM consumer_hh
