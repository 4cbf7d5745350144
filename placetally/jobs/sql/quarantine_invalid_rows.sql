SELECT run_id, rank, country, population,
    CASE WHEN population_clean = '' THEN 'no_digits'
         WHEN population_numeric IS NULL THEN 'too_large' ELSE 'not_positive' END AS reason
FROM records WHERE NOT is_valid
