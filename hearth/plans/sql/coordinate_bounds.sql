-- Bounding box of household locations; junk points count.
SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM consumer_hh
