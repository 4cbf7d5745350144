SELECT run_id, measure, count(value) AS n, avg(value) AS mean,
    CASE WHEN n < 2 THEN NULL WHEN min(value) = max(value) THEN 0
         WHEN bool_or(isinf(value)) THEN 'nan'::DOUBLE
         ELSE stddev_samp(value) FILTER (isfinite(value)) END AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM (
    SELECT run_id,
        unnest(['population_numeric', 'percentage_numeric', 'population_millions']) AS measure,
        unnest([population_numeric::DOUBLE, percentage_numeric, population_millions]) AS value
    FROM valid
) GROUP BY run_id, measure
