SELECT run_id, rank, population AS country, percentage AS population, date AS percentage,
    source AS date, NULL::VARCHAR AS source
FROM records
WHERE run_id IN (
    SELECT run_id FROM records GROUP BY run_id
    HAVING count(*) < 2 * count(*) FILTER (
        regexp_full_match(country, '[0-9]+')
        AND regexp_matches(population, '^[\s\v\x85\p{Z}]*\p{L}[^0-9\[(]*($|[\[(])')
        AND TRY_CAST(regexp_replace(percentage, '[^0-9]', '', 'g') AS BIGINT) > 0))
