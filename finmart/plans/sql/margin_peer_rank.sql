SELECT siren, date_cloture_exercice, secteur_activite, CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year,
       marge_ebe,
       CASE WHEN count(*) OVER g = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY secteur_activite, year(date_cloture_exercice) ORDER BY marge_ebe) - 1)
                 / (count(*) OVER g - 1) END AS pct_rank
FROM kpi_mart
WINDOW g AS (PARTITION BY secteur_activite, year(date_cloture_exercice))
