SELECT siren, date_cloture_exercice, zone_liquidite, alerte_liquidite_flag, classe_caf_sur_ca,
       zone_capacite_remboursement, alerte_remboursement_flag
FROM filings_grown
