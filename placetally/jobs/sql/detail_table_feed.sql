SELECT dataset_id, position::INT AS position, country_clean AS pais,
    population_millions AS poblacion_m, percentage_numeric AS pct_mundial
FROM rankings WHERE continent_filter = 'Africa' AND position <= 15
