SELECT run_id, position::INT AS position, rank, nullif(country_clean, '') AS country_clean,
    coalesce(continent, 'Other') AS continent, population_numeric,
    sum(population_numeric) OVER (PARTITION BY run_id ORDER BY position) / 1e9 AS cumulative_pop
FROM valid LEFT JOIN continent_lookup l ON l.country = nullif(valid.country_clean, '')
WHERE position <= 20
