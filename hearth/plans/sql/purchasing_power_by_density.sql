-- Mean spend and purchasing power (mean x households with a density code) per density code.
SELECT y_column, density, n_rows, mean, mean * n_rows AS purch_power
FROM (
    SELECT 'F3931' AS y_column, F7504 AS density, CAST(count(F7504) AS BIGINT) AS n_rows, avg(F3931) AS mean FROM consumer_hh GROUP BY F7504
    UNION ALL
    SELECT 'F3927', F7504, CAST(count(F7504) AS BIGINT), avg(F3927) FROM consumer_hh GROUP BY F7504
    UNION ALL
    SELECT 'F7035', F7504, CAST(count(F7504) AS BIGINT), avg(F7035) FROM consumer_hh GROUP BY F7504
)
