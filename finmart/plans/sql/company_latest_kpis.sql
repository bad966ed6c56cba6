SELECT siren, date_cloture_exercice, chiffre_d_affaires, resultat_net, zone_solvabilite, zone_liquidite,
       score_risque_simple, classe_risque_globale, signal_risque, secteur_activite, categorie_entreprise
FROM kpi_mart
QUALIFY row_number() OVER (PARTITION BY siren ORDER BY date_cloture_exercice DESC) = 1
