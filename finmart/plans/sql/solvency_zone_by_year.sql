SELECT CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year, zone_solvabilite, count(*) AS filings,
       CAST(sum(chiffre_d_affaires) AS BIGINT) AS total_revenue
FROM kpi_mart
GROUP BY 1, 2
