SELECT run_id, rank AS ranking, country_clean AS pais, population_millions AS poblacion_m,
    percentage_numeric AS pct_mundial, population_category AS categoria
FROM valid WHERE source_position <= 10
