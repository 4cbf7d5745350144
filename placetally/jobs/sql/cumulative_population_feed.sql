SELECT dataset_id, position::INT AS position, figure_id, country_clean,
    CASE WHEN population_numeric IS NOT NULL
         THEN sum(population_numeric) OVER (PARTITION BY dataset_id ORDER BY position) / 1e9
    END AS cumulative_pop
FROM rankings WHERE continent_filter = 'Asia' AND position <= 50
