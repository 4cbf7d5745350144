SELECT run_id, count(*) AS valid_records,
    count(*) FILTER (population_numeric > previous_population) AS rises,
    min(rank) FILTER (population_numeric > previous_population) AS first_rise_rank,
    arg_min(rank, position) AS largest_rank,
    (count(*) FILTER (position <= 10 AND source_position <= 10))::INT AS top10_overlap
FROM valid GROUP BY run_id
