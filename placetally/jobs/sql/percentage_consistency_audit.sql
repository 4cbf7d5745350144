SELECT figure_id, dataset_id,
    median(100 * population_numeric::DOUBLE / percentage_numeric) OVER (PARTITION BY dataset_id)
        AS world_total,
    100 * population_numeric::DOUBLE / world_total AS expected_percentage,
    percentage_numeric / expected_percentage AS ratio
FROM place_figures
WHERE population_numeric > 0 AND percentage_numeric > 0 AND isfinite(percentage_numeric)
