SELECT scraped_at::DATE AS day, count(*) AS total_records,
    count(*) FILTER (is_valid) AS valid_records, count(*) FILTER (NOT is_valid) AS invalid_records,
    max(scraped_at) AS last_scraped_at
FROM records GROUP BY day
