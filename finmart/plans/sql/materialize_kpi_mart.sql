SELECT CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year, count(*) AS row_count FROM kpi_mart GROUP BY 1
