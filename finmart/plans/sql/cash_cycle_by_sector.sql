SELECT secteur_activite, count(*) AS filings, min(cycle_conversion_tresorerie_jours) AS min_days,
       max(cycle_conversion_tresorerie_jours) AS max_days, avg(cycle_conversion_tresorerie_jours) AS avg_days,
       quantile_cont(cycle_conversion_tresorerie_jours, 0.5) AS median_days
FROM kpi_mart
WHERE cycle_conversion_tresorerie_jours IS NOT NULL
GROUP BY secteur_activite
