SELECT dataset_id,
    CASE WHEN name IS NULL THEN continent ELSE continent || '/' || name END AS node_id,
    CASE WHEN name IS NULL THEN 1 ELSE 2 END AS level,
    CASE WHEN name IS NULL THEN '' ELSE continent END AS parent_id,
    coalesce(name, continent) AS label,
    sum(population_numeric)::DECIMAL(38, 0) AS population,
    sum(population_numeric * population_millions) / sum(population_numeric) AS colour_value
FROM (
    SELECT *, coalesce(country_clean, '') AS name
    FROM figures WHERE position <= 20 AND population_numeric > 0
) GROUP BY dataset_id, continent, ROLLUP (name)
