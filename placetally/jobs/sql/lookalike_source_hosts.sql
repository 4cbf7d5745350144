SELECT host, CASE WHEN accepted THEN 'wrongly_accepted' ELSE 'wrongly_refused' END AS finding,
    count(*) AS runs, coalesce(sum(total_records), 0)::BIGINT AS records
FROM (SELECT *, lower(regexp_replace(regexp_extract(authority, '[^@]*$'), ':\d+$', '')) AS host
    FROM runs)
LEFT JOIN run_counts USING (run_id)
WHERE accepted <> (host = 'gazetteer.example' OR ends_with(host, '.gazetteer.example'))
GROUP BY ALL
