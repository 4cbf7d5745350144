SELECT figure_id,
    CASE WHEN percentage_numeric IS NOT NULL THEN sum(percentage_numeric)
        OVER (ORDER BY figure_id) END
        AS cumulative_percentage
FROM figures
