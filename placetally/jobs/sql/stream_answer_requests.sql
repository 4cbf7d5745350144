SELECT request_id, count(figure_id)::INT AS shown_rows,
    coalesce(sum(population_numeric), 0)::DECIMAL(38, 0) AS shown_population,
    arg_min(figure_id, position) AS first_figure_id
FROM requests q
LEFT JOIN rankings r
    ON r.dataset_id = q.dataset_id AND r.continent_filter = q.continent_filter AND position <= top_n
GROUP BY request_id
