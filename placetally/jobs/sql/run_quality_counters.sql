WITH delivered AS (
    SELECT run_id, count(DISTINCT rank) AS total, count(*) AS deliveries,
        count(DISTINCT rank) FILTER (is_valid) AS good,
        count(DISTINCT rank) FILTER (population_numeric IS NULL) AS unreadable
    FROM cleaned_rows GROUP BY run_id
)
SELECT run_id, started_at, extraction_seconds, coalesce(total, 0) AS total_records,
    coalesce(good, 0) AS valid_records, coalesce(total - good, 0) AS invalid_records,
    coalesce(unreadable, 0) AS unreadable_records, coalesce(deliveries - total, 0)
        AS redelivered_rows
FROM scrape_runs FULL JOIN delivered USING (run_id)
