SELECT dataset_id, continent, count(*) AS places,
    sum(population_numeric)::DECIMAL(38, 0) AS total_population,
    avg(population_numeric) AS mean_population,
    100 * sum(population_numeric)::DOUBLE / sum(sum(population_numeric))
        OVER (PARTITION BY dataset_id)
        AS share_percent,
    first(figure_id ORDER BY position) AS largest_figure_id,
    first(country_clean ORDER BY position) AS largest_name
FROM figures WHERE population_numeric > 0 GROUP BY dataset_id, continent
