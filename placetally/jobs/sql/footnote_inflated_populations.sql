SELECT run_id, rank, population, population_numeric AS digits_only,
    TRY_CAST(regexp_replace(population, '\[[^\]]*\]|[^0-9]', '', 'g') AS BIGINT)
        AS without_footnotes
FROM records WHERE regexp_matches(population, '\[[^\]]*[0-9][^\]]*\]')
