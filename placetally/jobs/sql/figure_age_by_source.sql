SELECT source_kind, count(*) AS records, count(*) FILTER (age IS NULL) AS undated_records,
    count(*) FILTER (age < 0) AS future_records, avg(age) FILTER (age >= 0) AS mean_age_days,
    (max(age) FILTER (age >= 0))::INT AS max_age_days
FROM (
    SELECT regexp_replace(regexp_extract(coalesce(source, ''), '^[^\[(]*'),
                          '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS source_kind,
        scraped_at::DATE - printed_day AS age
    FROM records
) GROUP BY source_kind
