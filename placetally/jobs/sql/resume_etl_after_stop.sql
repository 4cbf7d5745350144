SELECT run_id, rank, country_clean, population_numeric, relative_rank, population_diff FROM valid
