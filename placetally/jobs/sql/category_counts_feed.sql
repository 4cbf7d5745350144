SELECT dataset_id, population_category, count(*) AS places,
    row_number() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC, population_category)::INT
        AS position
FROM figures WHERE figures.position <= 20 AND population_category IS NOT NULL
GROUP BY dataset_id, population_category
