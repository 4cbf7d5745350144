SELECT run_id, authority,
    CASE WHEN accepted THEN 'accepted' WHEN authority IS NULL THEN 'not_https'
         ELSE 'domain_not_allowed' END AS verdict
FROM runs
