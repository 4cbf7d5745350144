-- Tables that the queries in this folder build on. DuckDB evaluates only those that a query uses.
WITH RECURSIVE
cleaned_rows AS (
    SELECT *,
        regexp_replace(coalesce(population, ''), '[^0-9]', '', 'g') AS population_clean,
        regexp_replace(replace(percentage, '%', ''),
                       '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS percentage_clean,
        regexp_replace(regexp_extract(country, '^[^\[(]*'),
                       '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS country_clean,
        TRY_CAST(population_clean AS BIGINT) AS population_numeric,
        CASE WHEN regexp_full_match(percentage_clean,
            '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
             THEN TRY_CAST(percentage_clean AS DOUBLE) END AS percentage_numeric,
        coalesce(population_numeric > 0, false) AS is_valid,
        CASE WHEN regexp_full_match(date,
            '\d\d? (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}')
              AND date NOT LIKE '% 0000'
             THEN try_strptime(date, '%d %b %Y')::DATE END AS printed_day
    FROM scraped_rows
),
records AS (SELECT DISTINCT * FROM cleaned_rows),
sizes AS (
    SELECT population_numeric,
        population_numeric / 1e6 * 100 AS hundredths,
        CASE WHEN hundredths - floor(hundredths) = 0.5 THEN 2 * round(hundredths / 2)
             ELSE round(hundredths) END / 100 AS population_millions,
        CASE WHEN population_numeric > 500000000 THEN 5
             WHEN population_numeric > 100000000 THEN 4
             WHEN population_numeric > 50000000 THEN 3
             WHEN population_numeric > 10000000 THEN 2
             WHEN population_numeric > 0 THEN 1 END AS category_order,
        ['Pequeño', 'Mediano', 'Grande', 'Muy Grande', 'Mega Poblado'][category_order]
            AS population_category
    FROM (SELECT population_numeric FROM records UNION SELECT population_numeric FROM place_figures)
),
valid AS (
    SELECT *,
        row_number() OVER in_source_order AS source_position,
        row_number() OVER (PARTITION BY run_id ORDER BY population_numeric DESC, rank) AS position,
        lag(population_numeric) OVER in_source_order AS previous_population,
        abs(population_numeric - previous_population)::DOUBLE AS population_diff,
        dense_rank() OVER (PARTITION BY run_id ORDER BY population_numeric DESC)::DOUBLE
            AS relative_rank
    FROM records JOIN sizes USING (population_numeric)
    WHERE is_valid
    WINDOW in_source_order AS (PARTITION BY run_id ORDER BY rank)
),
run_counts AS (
    SELECT run_id, count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records
    FROM records GROUP BY run_id
),
runs AS (
    SELECT *,
        CASE WHEN starts_with(url, 'https://') THEN regexp_extract(url[9:], '^[^/?#]*') END
            AS authority,
        coalesce(contains(authority, 'gazetteer.example'), false) AS accepted
    FROM scrape_runs
),
entries AS (
    SELECT url, started_at, run_id, country_clean, rank, population_numeric, date
    FROM records JOIN scrape_runs USING (run_id)
    WHERE is_valid AND country_clean <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, country_clean ORDER BY rank) = 1
),
figures AS (
    SELECT figure_id, dataset_id, country_clean, f.population_numeric,
        CASE WHEN NOT isnan(percentage_numeric) THEN percentage_numeric END AS percentage_numeric,
        coalesce(continent, 'Other') AS continent,
        population_millions, population_category, category_order,
        row_number() OVER (PARTITION BY dataset_id
                           ORDER BY f.population_numeric DESC NULLS LAST, figure_id) AS position
    FROM place_figures f
    LEFT JOIN sizes s ON s.population_numeric = f.population_numeric
    LEFT JOIN continent_lookup ON country = country_clean
),
rankings AS (
    SELECT * EXCLUDE (position),
        row_number() OVER (PARTITION BY dataset_id, continent_filter ORDER BY position) AS position
    FROM (SELECT *, unnest(['all', continent]) AS continent_filter FROM figures)
),
requests AS (
    SELECT DISTINCT request_id, dataset_id, coalesce(top_n, 20) AS top_n,
        coalesce(continent, 'all') AS continent_filter
    FROM dashboard_requests
),
kpis AS (
    SELECT dataset_id, count(*) AS total_countries,
        coalesce(sum(population_numeric), 0)::DECIMAL(38, 0) AS total_population,
        sum(population_numeric)::DOUBLE / count(population_numeric) AS mean_population,
        coalesce(sum(percentage_numeric) FILTER (position <= 10), 0) AS top10_share
    FROM figures GROUP BY dataset_id
)
