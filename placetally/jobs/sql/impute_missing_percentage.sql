WITH fits AS (
    SELECT dataset_id, count(*) AS training_rows,
        sum(population_numeric * percentage_numeric) / sum(pow(population_numeric, 2)) AS slope
    FROM figures WHERE population_numeric > 0 AND isfinite(percentage_numeric) GROUP BY dataset_id
)
SELECT figure_id, dataset_id, coalesce(training_rows, 0) AS training_rows,
    slope * population_numeric AS imputed_percentage
FROM figures LEFT JOIN fits USING (dataset_id)
WHERE population_numeric > 0 AND percentage_numeric IS NULL
