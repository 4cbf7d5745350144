WITH best AS (
    FROM figures WHERE population_numeric > 0 AND country_clean IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY country_clean ORDER BY population_numeric DESC, figure_id) = 1
)
SELECT continent, place::INT AS position, country_clean, figure_id, population_numeric
FROM (
    SELECT *, row_number() OVER (PARTITION BY continent ORDER BY population_numeric DESC, figure_id)
        AS place
    FROM best
) WHERE place <= 20
