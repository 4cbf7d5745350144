SELECT request_id, position::INT AS position, figure_id, country_clean, population_numeric
FROM requests JOIN rankings USING (dataset_id, continent_filter)
WHERE position <= top_n
