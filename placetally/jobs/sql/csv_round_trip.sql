SELECT run_id, rank, nullif(country, '') AS country, nullif(population, '') AS population,
    nullif(percentage, '') AS percentage, nullif(date, '') AS date, nullif(source, '') AS source
FROM scraped_rows
