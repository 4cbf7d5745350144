SELECT figure_id, dataset_id, position, country_clean, population_numeric, percentage_numeric,
    continent
FROM figures
