WITH openings AS (
    FROM entries
    QUALIFY population_numeric IS DISTINCT FROM
        lag(population_numeric) OVER (PARTITION BY url, country_clean ORDER BY started_at, run_id)
)
SELECT url, country_clean, (row_number() OVER in_time)::INT AS version, run_id, population_numeric,
    started_at AS valid_from, lead(started_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY url, country_clean ORDER BY started_at, run_id)
