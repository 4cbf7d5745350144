SELECT coalesce(population, '') AS population, population_clean, population_numeric,
    count(*) AS records
FROM records GROUP BY ALL
