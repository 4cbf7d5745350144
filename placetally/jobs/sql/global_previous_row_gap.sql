SELECT figure_id, population_diff,
    CASE WHEN gap - floor(gap) = 0.5 THEN 2 * round(gap / 2) ELSE round(gap) END / 100
        AS population_diff_millions
FROM (
    SELECT figure_id,
        abs(population_numeric::HUGEINT - lag(population_numeric) OVER (ORDER BY figure_id))::DOUBLE
            AS population_diff,
        population_diff / 1e6 * 100 AS gap
    FROM place_figures
)
