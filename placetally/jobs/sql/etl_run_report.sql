SELECT run_id, count(*) AS valid_records,
    sum(population_numeric)::DECIMAL(38, 0) AS total_population,
    reverse(array_to_string(
        regexp_extract_all(reverse(sum(population_numeric)::VARCHAR), '\d{1,3}'), ','))
            AS total_text,
    avg(population_numeric) AS mean_population,
    max(country_clean) FILTER (source_position = 1) AS first_country,
    max(population_millions) FILTER (source_position = 1) AS first_millions,
    coalesce(sum(percentage_numeric) FILTER (source_position <= 10), 0) AS top10_share
FROM valid GROUP BY run_id
