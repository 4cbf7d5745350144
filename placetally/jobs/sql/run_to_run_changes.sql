WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY url ORDER BY started_at, run_id)
        AS previous_run_id
    FROM (SELECT DISTINCT url, started_at, run_id FROM entries)
    QUALIFY previous_run_id IS NOT NULL
), later AS (
    SELECT p.*, country_clean, population_numeric AS new_population, rank AS new_rank
    FROM pairs p JOIN entries e ON e.run_id = p.run_id
), earlier AS (
    SELECT p.*, country_clean, population_numeric AS old_population, rank AS old_rank
    FROM pairs p JOIN entries e ON e.run_id = p.previous_run_id
)
SELECT run_id, country_clean, previous_run_id,
    CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'revised' END
        AS change,
    old_population, new_population, old_rank, new_rank
FROM later FULL JOIN earlier USING (run_id, previous_run_id, country_clean)
WHERE old_population IS DISTINCT FROM new_population
