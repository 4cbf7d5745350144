SELECT *, printf('%.2fB', total_population::DOUBLE / 1e9) AS total_text,
    printf('%.1fM', mean_population / 1e6) AS mean_text,
    printf('%.1f%%', top10_share) AS share_text,
    total_countries::VARCHAR AS countries_text
FROM kpis
