SELECT siren, date_cloture_exercice, zone_solvabilite, alerte_endettement_flag, alerte_autonomie_flag,
       alerte_solvabilite
FROM filings_grown
