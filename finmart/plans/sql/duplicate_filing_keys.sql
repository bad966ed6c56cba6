SELECT extraction_timestamp, siren, date_cloture_exercice, sum(n) AS row_count, count(*) AS distinct_rows
FROM (
    SELECT *, count(*) AS n FROM ratios_inpi_raw
    WHERE extraction_timestamp IS NOT NULL
      AND siren IS NOT NULL AND date_cloture_exercice IS NOT NULL
      AND chiffre_d_affaires IS NOT NULL AND marge_brute IS NOT NULL AND ebe IS NOT NULL AND ebit IS NOT NULL
      AND resultat_net IS NOT NULL AND taux_d_endettement IS NOT NULL AND ratio_de_liquidite IS NOT NULL
      AND ratio_de_vetuste IS NOT NULL AND autonomie_financiere IS NOT NULL
      AND poids_bfr_exploitation_sur_ca IS NOT NULL AND couverture_des_interets IS NOT NULL
      AND caf_sur_ca IS NOT NULL AND capacite_de_remboursement IS NOT NULL AND marge_ebe IS NOT NULL
      AND resultat_courant_avant_impots_sur_ca IS NOT NULL AND poids_bfr_exploitation_sur_ca_jours IS NOT NULL
      AND rotation_des_stocks_jours IS NOT NULL AND credit_clients_jours IS NOT NULL
      AND credit_fournisseurs_jours IS NOT NULL AND type_bilan IS NOT NULL
    GROUP BY ALL
)
GROUP BY extraction_timestamp, siren, date_cloture_exercice
HAVING sum(n) > 1
