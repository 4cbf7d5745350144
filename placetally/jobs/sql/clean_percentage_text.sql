SELECT percentage, percentage_clean, percentage_numeric, count(*) AS records
FROM records WHERE percentage IS NOT NULL GROUP BY ALL
