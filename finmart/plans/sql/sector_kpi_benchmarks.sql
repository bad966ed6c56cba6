SELECT secteur_activite, closing_year, ratio, count(*) AS filings,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM (
    SELECT secteur_activite, CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year,
           unnest(['marge_ebe', 'taux_d_endettement', 'autonomie_financiere', 'ratio_de_liquidite', 'caf_sur_ca']) AS ratio,
           unnest([marge_ebe, taux_d_endettement, autonomie_financiere, ratio_de_liquidite, caf_sur_ca]) AS value
    FROM kpi_mart
)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
