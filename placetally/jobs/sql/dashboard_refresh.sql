SELECT dataset_id, position::INT AS position, figure_id, country_clean, continent,
    population_millions, population_category,
    CASE WHEN population_numeric IS NOT NULL
         THEN sum(population_numeric) OVER (PARTITION BY dataset_id ORDER BY position) / 1e9
    END AS cumulative_pop,
    position <= 15 AS in_detail_table
FROM figures WHERE position <= 20
