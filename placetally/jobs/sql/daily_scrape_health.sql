SELECT started_at::DATE AS day, count(*) AS runs, count(*) FILTER (NOT accepted) AS refused_runs,
    count(*) FILTER (accepted AND c.total_records IS NULL) AS empty_runs,
    coalesce(sum(c.total_records), 0)::BIGINT AS total_records,
    100 * sum(c.total_records - valid_records) / sum(c.total_records) AS invalid_percent,
    avg(extraction_seconds) FILTER (NOT isnan(extraction_seconds)) AS mean_extraction_seconds
FROM runs LEFT JOIN run_counts c USING (run_id) GROUP BY day
