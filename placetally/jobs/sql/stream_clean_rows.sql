SELECT run_id, rank, CASE WHEN is_valid THEN 'clean' ELSE 'quarantine' END AS destination,
    country_clean, CASE WHEN is_valid THEN population_numeric END AS population_numeric,
    percentage_numeric, population_category
FROM records LEFT JOIN sizes USING (population_numeric)
