WITH inspected AS (
    SELECT file_id, size_bytes,
        CASE WHEN ends_with(path, '.csv') THEN 'csv'
             WHEN ends_with(path, '.xlsx') OR ends_with(path, '.xls') THEN 'excel'
             WHEN ends_with(path, '.parquet') THEN 'parquet' END AS reader,
        '(?:"(?:[^"]|"")*"?)?[^,\n]*' AS field,
        regexp_replace(content, '^\x{FEFF}?(\r?\n)*', '') AS body,
        regexp_replace(regexp_extract(body, field || '(?:,' || field || ')*'), '\r$', '') AS header,
        regexp_extract_all(',' || header, ',(' || field || ')', 1) AS names,
        [name FOR name IN ['country_clean', 'population_numeric', 'percentage_numeric']
              IF NOT list_has_any(names, [name, '"' || name, '"' || name || '"'])][1] AS absent
    FROM upload_files
)
SELECT file_id, reader,
    CASE WHEN size_bytes IS NULL THEN 'not_found'
         WHEN reader IS NULL THEN 'unsupported_format'
         WHEN reader <> 'csv' THEN 'not_inspected'
         WHEN coalesce(header, '') = '' THEN 'empty'
         WHEN absent IS NOT NULL THEN 'missing_column' ELSE 'ok' END AS status,
    CASE WHEN status = 'missing_column' THEN absent END AS missing_column
FROM inspected
