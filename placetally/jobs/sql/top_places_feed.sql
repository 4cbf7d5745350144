SELECT dataset_id, continent_filter, position::INT AS position, figure_id, country_clean,
    population_millions
FROM rankings
WHERE position <= 20 AND continent_filter IN ('all', 'Asia', 'Africa', 'Europe', 'Americas',
    'Oceania')
