WITH chosen AS (
    SELECT url, date_trunc('month', started_at)::DATE AS month, run_id
    FROM scrape_runs JOIN run_counts USING (run_id) WHERE valid_records > 0
    QUALIFY row_number() OVER (PARTITION BY url, month ORDER BY started_at DESC, run_id DESC) = 1
), totals AS (
    SELECT url, month, coalesce(continent, 'Other') AS continent, run_id, count(*) AS places,
        sum(population_numeric)::DECIMAL(38, 0) AS total_population
    FROM chosen JOIN records USING (run_id)
    LEFT JOIN continent_lookup l ON l.country = country_clean
    WHERE is_valid GROUP BY ALL
)
SELECT *, lag(total_population) OVER (PARTITION BY url, continent ORDER BY month) AS previous_total
FROM totals
