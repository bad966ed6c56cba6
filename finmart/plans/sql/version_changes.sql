SELECT coalesce(a.siren, b.siren) AS siren, coalesce(a.date_cloture_exercice, b.date_cloture_exercice) AS date_cloture_exercice,
       CASE WHEN a.siren IS NULL THEN 'added' WHEN b.siren IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM clean_ratios_by_version WHERE extraction_timestamp =
          (SELECT DISTINCT extraction_timestamp FROM ratios_inpi_raw WHERE extraction_timestamp IS NOT NULL
           ORDER BY 1 DESC LIMIT 1 OFFSET 1)) a
FULL OUTER JOIN (SELECT * FROM clean_ratios_by_version WHERE extraction_timestamp = (SELECT max(extraction_timestamp) FROM ratios_inpi_raw)) b
    ON a.siren = b.siren AND a.date_cloture_exercice = b.date_cloture_exercice
WHERE a.siren IS NULL OR b.siren IS NULL
   OR a.chiffre_d_affaires IS DISTINCT FROM b.chiffre_d_affaires OR a.marge_brute IS DISTINCT FROM b.marge_brute
   OR a.ebe IS DISTINCT FROM b.ebe OR a.ebit IS DISTINCT FROM b.ebit OR a.resultat_net IS DISTINCT FROM b.resultat_net
   OR a.taux_d_endettement IS DISTINCT FROM b.taux_d_endettement OR a.ratio_de_liquidite IS DISTINCT FROM b.ratio_de_liquidite
   OR a.ratio_de_vetuste IS DISTINCT FROM b.ratio_de_vetuste OR a.autonomie_financiere IS DISTINCT FROM b.autonomie_financiere
   OR a.poids_bfr_exploitation_sur_ca IS DISTINCT FROM b.poids_bfr_exploitation_sur_ca
   OR a.couverture_des_interets IS DISTINCT FROM b.couverture_des_interets OR a.caf_sur_ca IS DISTINCT FROM b.caf_sur_ca
   OR a.capacite_de_remboursement IS DISTINCT FROM b.capacite_de_remboursement OR a.marge_ebe IS DISTINCT FROM b.marge_ebe
   OR a.resultat_courant_avant_impots_sur_ca IS DISTINCT FROM b.resultat_courant_avant_impots_sur_ca
   OR a.poids_bfr_exploitation_sur_ca_jours IS DISTINCT FROM b.poids_bfr_exploitation_sur_ca_jours
   OR a.rotation_des_stocks_jours IS DISTINCT FROM b.rotation_des_stocks_jours
   OR a.credit_clients_jours IS DISTINCT FROM b.credit_clients_jours
   OR a.credit_fournisseurs_jours IS DISTINCT FROM b.credit_fournisseurs_jours OR a.type_bilan IS DISTINCT FROM b.type_bilan
