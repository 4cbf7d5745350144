WITH asked AS (
    SELECT run_id, unnest(formats) AS format, generate_subscripts(formats, 1)::INT AS position
    FROM (SELECT run_id, coalesce(output_formats, ['csv', 'excel']) AS formats FROM scrape_runs)
), judged AS (
    SELECT *, CASE WHEN format IN ('csv', 'json', 'parquet') THEN 'written'
                   WHEN format = 'excel' THEN 'skipped' ELSE 'unsupported' END AS own_status
    FROM asked
)
SELECT run_id, position, format,
    CASE WHEN total_records IS NULL THEN 'no_data'
         WHEN position > min(position) FILTER (own_status = 'unsupported')
             OVER (PARTITION BY run_id)
         THEN 'aborted' ELSE own_status END AS status,
    CASE WHEN status = 'written' THEN valid_records ELSE 0 END AS rows_written
FROM judged LEFT JOIN run_counts USING (run_id)
