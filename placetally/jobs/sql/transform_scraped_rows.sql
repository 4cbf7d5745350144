SELECT run_id, rank, country, population, percentage, date, source,
    population_clean, percentage_clean, country_clean, population_numeric, percentage_numeric,
    rank AS rank_numeric, population_category,
    '2026-02-01 12:00:00' AS processed_at, 2026 AS extraction_year, population_millions,
    CASE WHEN percentage_numeric IS NOT NULL
         THEN sum(percentage_numeric) OVER (PARTITION BY run_id ORDER BY rank)
    END AS cumulative_percentage,
    relative_rank, population_diff,
    CASE WHEN gap - floor(gap) = 0.5 THEN 2 * round(gap / 2) ELSE round(gap) END / 100
        AS population_diff_millions
FROM (SELECT *, population_diff / 1e6 * 100 AS gap FROM valid)
