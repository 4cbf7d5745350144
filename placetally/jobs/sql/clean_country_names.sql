SELECT country_clean, count(*) AS records, count(DISTINCT country) AS spellings,
    count(DISTINCT run_id) AS runs, first(country ORDER BY uses DESC, country) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY country) AS uses FROM records WHERE country IS NOT NULL)
GROUP BY country_clean
