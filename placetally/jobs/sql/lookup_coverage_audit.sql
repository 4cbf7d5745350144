SELECT country_clean AS name, 'unmapped' AS finding, 'Other' AS continent, count(*) AS records,
    count(DISTINCT dataset_id) AS datasets, max(population_numeric) AS largest_population
FROM place_figures ANTI JOIN continent_lookup ON country = country_clean
WHERE country_clean IS NOT NULL GROUP BY country_clean
UNION ALL
SELECT country, 'unused', continent, 0, 0, NULL
FROM continent_lookup ANTI JOIN place_figures ON country = country_clean
