SELECT dataset_id, count(*) AS places, max(total)::DECIMAL(38, 0) AS total_population,
    min(position) FILTER (100 * reached >= 50 * total) AS places_for_50,
    min(position) FILTER (100 * reached >= 80 * total) AS places_for_80,
    min(position) FILTER (100 * reached >= 95 * total) AS places_for_95
FROM (
    SELECT dataset_id, position,
        sum(population_numeric) OVER (PARTITION BY dataset_id ORDER BY position) AS reached,
        sum(population_numeric) OVER (PARTITION BY dataset_id) AS total
    FROM figures WHERE population_numeric > 0
) GROUP BY dataset_id
