SELECT siren, date_cloture_exercice, extraction_timestamp, missing
FROM (
    SELECT siren, date_cloture_exercice, extraction_timestamp,
           list_filter([
               CASE WHEN siren IS NULL THEN 'siren' END,
               CASE WHEN date_cloture_exercice IS NULL THEN 'date_cloture_exercice' END,
               CASE WHEN chiffre_d_affaires IS NULL THEN 'chiffre_d_affaires' END,
               CASE WHEN marge_brute IS NULL THEN 'marge_brute' END,
               CASE WHEN ebe IS NULL THEN 'ebe' END,
               CASE WHEN ebit IS NULL THEN 'ebit' END,
               CASE WHEN resultat_net IS NULL THEN 'resultat_net' END,
               CASE WHEN taux_d_endettement IS NULL THEN 'taux_d_endettement' END,
               CASE WHEN ratio_de_liquidite IS NULL THEN 'ratio_de_liquidite' END,
               CASE WHEN ratio_de_vetuste IS NULL THEN 'ratio_de_vetuste' END,
               CASE WHEN autonomie_financiere IS NULL THEN 'autonomie_financiere' END,
               CASE WHEN poids_bfr_exploitation_sur_ca IS NULL THEN 'poids_bfr_exploitation_sur_ca' END,
               CASE WHEN couverture_des_interets IS NULL THEN 'couverture_des_interets' END,
               CASE WHEN caf_sur_ca IS NULL THEN 'caf_sur_ca' END,
               CASE WHEN capacite_de_remboursement IS NULL THEN 'capacite_de_remboursement' END,
               CASE WHEN marge_ebe IS NULL THEN 'marge_ebe' END,
               CASE WHEN resultat_courant_avant_impots_sur_ca IS NULL THEN 'resultat_courant_avant_impots_sur_ca' END,
               CASE WHEN poids_bfr_exploitation_sur_ca_jours IS NULL THEN 'poids_bfr_exploitation_sur_ca_jours' END,
               CASE WHEN rotation_des_stocks_jours IS NULL THEN 'rotation_des_stocks_jours' END,
               CASE WHEN credit_clients_jours IS NULL THEN 'credit_clients_jours' END,
               CASE WHEN credit_fournisseurs_jours IS NULL THEN 'credit_fournisseurs_jours' END,
               CASE WHEN type_bilan IS NULL THEN 'type_bilan' END
           ], lambda x: x IS NOT NULL) AS missing
    FROM ratios_inpi_raw
)
WHERE len(missing) > 0
