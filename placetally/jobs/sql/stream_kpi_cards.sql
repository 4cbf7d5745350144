SELECT * FROM kpis
