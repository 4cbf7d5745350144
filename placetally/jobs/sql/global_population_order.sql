SELECT figure_id,
    row_number() OVER (ORDER BY population_numeric DESC NULLS LAST, figure_id) AS position,
    country_clean, population_numeric
FROM place_figures
