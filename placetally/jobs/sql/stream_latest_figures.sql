SELECT country_clean, run_id, rank, population_numeric, date, scraped_at
FROM records WHERE is_valid AND country_clean <> ''
QUALIFY row_number()
    OVER (PARTITION BY country_clean ORDER BY scraped_at DESC, run_id DESC, rank) = 1
