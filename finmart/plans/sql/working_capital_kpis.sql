SELECT siren, date_cloture_exercice, cycle_conversion_tresorerie_jours, zone_bfr_jours, alerte_bfr,
       classe_bfr_jours, zone_rotation_stocks, zone_credit_clients, zone_credit_fournisseurs
FROM filings_grown
