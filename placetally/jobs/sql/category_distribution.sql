WITH slots AS (
    SELECT run_id, unnest([1, 2, 3, 4, 5]) AS category_order,
        unnest(['Pequeño', 'Mediano', 'Grande', 'Muy Grande', 'Mega Poblado']) AS label
    FROM run_counts WHERE valid_records > 0
)
SELECT run_id, label AS population_category, count(rank) AS places,
    row_number() OVER (PARTITION BY run_id ORDER BY count(rank) DESC, category_order)::INT
        AS position
FROM slots LEFT JOIN valid USING (run_id, category_order)
GROUP BY run_id, category_order, label
