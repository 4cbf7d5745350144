WITH views AS (
    SELECT *, unnest(range(5, 55, 5))::INT AS top_n
    FROM (
        SELECT dataset_id,
            unnest(['all', 'Asia', 'Africa', 'Europe', 'Americas', 'Oceania']) AS continent_filter
        FROM place_figures GROUP BY dataset_id
    )
)
SELECT v.dataset_id, v.continent_filter, top_n, count(figure_id)::INT AS shown_rows,
    coalesce(sum(population_numeric), 0)::DECIMAL(38, 0) AS shown_population,
    arg_max(figure_id, position) AS last_figure_id
FROM views v
LEFT JOIN rankings r
    ON r.dataset_id = v.dataset_id AND r.continent_filter = v.continent_filter AND position <= top_n
GROUP BY ALL
