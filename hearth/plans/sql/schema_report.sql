-- Name and lower-case type of every household column, in table order.
SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name = 'consumer_hh'
