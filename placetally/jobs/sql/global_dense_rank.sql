SELECT figure_id, population_numeric,
    CASE WHEN population_numeric IS NOT NULL
         THEN dense_rank() OVER (ORDER BY population_numeric DESC NULLS LAST)::DOUBLE
    END AS relative_rank
FROM place_figures
