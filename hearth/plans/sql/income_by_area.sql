-- Income statistics per area code, null area kept.
SELECT loc, CAST(count(loc) AS BIGINT) AS n_rows, CAST(count(F14592) AS BIGINT) AS y_count,
       avg(F14592) AS mean, stddev_samp(F14592) AS stddev,
       CAST(min(F14592) AS DOUBLE) AS min, CAST(max(F14592) AS DOUBLE) AS max,
       avg(F14592) * count(loc) AS purch_power
FROM consumer_hh GROUP BY loc
