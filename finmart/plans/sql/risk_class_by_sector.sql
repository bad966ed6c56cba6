SELECT secteur_activite, classe_risque_globale, count(*) AS filings, count(DISTINCT siren) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY secteur_activite) AS share
FROM kpi_mart
GROUP BY secteur_activite, classe_risque_globale
