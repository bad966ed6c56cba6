SELECT siren, date_cloture_exercice, chiffre_d_affaires, secteur_activite
FROM kpi_mart
WHERE etat_administratif = 'CESSÉ' AND date_cloture_exercice >= DATE '2024-01-01'
