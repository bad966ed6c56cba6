SELECT CASE grouping(secteur_activite, closing_year) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector' ELSE 'all' END
           AS level,
       secteur_activite, closing_year, count(*) AS filings, CAST(sum(chiffre_d_affaires) AS BIGINT) AS total_revenue,
       CAST(sum(resultat_net) AS BIGINT) AS total_net_income, avg(marge_ebe) AS avg_marge_ebe
FROM (SELECT *, CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year FROM kpi_mart)
GROUP BY ROLLUP (secteur_activite, closing_year)
