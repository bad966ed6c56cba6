SELECT categorie_entreprise, count(*) AS filings,
       avg(CAST(alerte_endettement_flag AS DOUBLE)) AS rate_endettement,
       avg(CAST(alerte_autonomie_flag AS DOUBLE)) AS rate_autonomie,
       avg(CAST(alerte_solvabilite AS DOUBLE)) AS rate_solvabilite,
       avg(CAST(alerte_liquidite_flag AS DOUBLE)) AS rate_liquidite,
       avg(CAST(alerte_bfr AS DOUBLE)) AS rate_bfr,
       avg(CAST(alerte_resultat_net_negatif AS DOUBLE)) AS rate_resultat_negatif,
       avg(CAST(alerte_remboursement_flag AS DOUBLE)) AS rate_remboursement
FROM kpi_mart
GROUP BY categorie_entreprise
