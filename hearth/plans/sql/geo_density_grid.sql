-- Household counts on a one-degree grid.
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell, CAST(count(*) AS BIGINT) AS n
FROM consumer_hh WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
