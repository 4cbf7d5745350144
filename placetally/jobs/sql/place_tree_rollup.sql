WITH RECURSIVE holders AS (
    SELECT DISTINCT country_clean, country_clean AS holder FROM place_figures
    UNION
    SELECT country_clean, parent
    FROM holders JOIN place_parents ON place = holder WHERE parent IS NOT NULL
)
SELECT dataset_id, holder AS place, count(*) AS records,
    coalesce(sum(population_numeric) FILTER (holder = country_clean), 0)::DECIMAL(38, 0)
        AS own_population,
    sum(population_numeric)::DECIMAL(38, 0) AS total_population
FROM place_figures JOIN holders USING (country_clean)
WHERE population_numeric > 0 GROUP BY dataset_id, holder
