SELECT dataset_id, label,
    row_number() OVER (PARTITION BY dataset_id ORDER BY population DESC, label)::INT AS position,
    population::DECIMAL(38, 0) AS population,
    100 * population::DOUBLE / sum(population) OVER (PARTITION BY dataset_id) AS share_percent
FROM (
    SELECT dataset_id, coalesce(country_clean, '') AS label, sum(population_numeric) AS population
    FROM figures WHERE position <= 20 AND population_numeric > 0 GROUP BY ALL
)
