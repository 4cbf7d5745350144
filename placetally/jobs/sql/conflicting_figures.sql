SELECT country_clean, date, count(DISTINCT population_numeric) AS variants,
    count(DISTINCT run_id) AS runs, min(population_numeric) AS lowest,
    max(population_numeric) AS highest,
    first(population_numeric ORDER BY votes DESC, population_numeric) AS consensus,
    max(votes) AS consensus_runs
FROM (
    SELECT *, count(DISTINCT run_id) OVER (PARTITION BY country_clean, date, population_numeric)
        AS votes
    FROM records WHERE is_valid AND country_clean <> '' AND date <> ''
) GROUP BY country_clean, date HAVING variants > 1
