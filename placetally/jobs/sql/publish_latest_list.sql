WITH published AS (
    SELECT url, run_id FROM scrape_runs JOIN run_counts USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT url, rank, run_id, country_clean, population_numeric
FROM published JOIN records USING (run_id) WHERE is_valid
