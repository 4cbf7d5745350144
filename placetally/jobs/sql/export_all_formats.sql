SELECT unnest(['csv', 'json', 'parquet']) AS format, run_id, count(*) AS row_count,
    sum(population_numeric)::DECIMAL(38, 0) AS total_population,
    count(percentage_numeric) AS percentage_count,
    coalesce(sum(length(source)), 0)::BIGINT AS source_chars
FROM records WHERE is_valid GROUP BY run_id
