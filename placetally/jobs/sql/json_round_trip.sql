SELECT figure_id, dataset_id, country_clean, population_numeric,
    CASE WHEN isfinite(percentage_numeric) THEN percentage_numeric END AS percentage_numeric
FROM place_figures
