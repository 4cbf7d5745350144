WITH points AS (
    SELECT DISTINCT country_clean, printed_day, population_numeric,
        (printed_day - DATE '2027-01-01') / 365.25::DOUBLE AS years
    FROM records
    WHERE is_valid AND country_clean <> '' AND regexp_full_match(population, '[0-9,]+')
        AND printed_day <= scraped_at
)
SELECT country_clean, count(*) AS points,
    exp(regr_slope(ln(population_numeric), years)) AS yearly_factor,
    exp(regr_intercept(ln(population_numeric), years)) AS forecast
FROM points GROUP BY country_clean
HAVING count(DISTINCT printed_day) >= 3 AND max(printed_day) - min(printed_day) >= 365
