SELECT url, country_clean, run_id, population_numeric, date,
    min(started_at) OVER (PARTITION BY url, country_clean) AS first_seen_at
FROM entries
QUALIFY row_number()
    OVER (PARTITION BY url, country_clean ORDER BY started_at DESC, run_id DESC) = 1
