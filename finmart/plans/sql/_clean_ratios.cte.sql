current_version AS (
    SELECT max(extraction_timestamp) AS v FROM ratios_inpi_raw
),
complete_ratios AS (
    SELECT * FROM ratios_inpi_raw r
    WHERE TRUE
          AND siren IS NOT NULL AND date_cloture_exercice IS NOT NULL
          AND chiffre_d_affaires IS NOT NULL AND marge_brute IS NOT NULL AND ebe IS NOT NULL AND ebit IS NOT NULL
          AND resultat_net IS NOT NULL AND taux_d_endettement IS NOT NULL AND ratio_de_liquidite IS NOT NULL
          AND ratio_de_vetuste IS NOT NULL AND autonomie_financiere IS NOT NULL
          AND poids_bfr_exploitation_sur_ca IS NOT NULL AND couverture_des_interets IS NOT NULL
          AND caf_sur_ca IS NOT NULL AND capacite_de_remboursement IS NOT NULL AND marge_ebe IS NOT NULL
          AND resultat_courant_avant_impots_sur_ca IS NOT NULL AND poids_bfr_exploitation_sur_ca_jours IS NOT NULL
          AND rotation_des_stocks_jours IS NOT NULL AND credit_clients_jours IS NOT NULL
          AND credit_fournisseurs_jours IS NOT NULL AND type_bilan IS NOT NULL
),
ranked_ratios AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY siren, date_cloture_exercice, extraction_timestamp
               ORDER BY
                            chiffre_d_affaires DESC NULLS LAST, marge_brute DESC NULLS LAST, ebe DESC NULLS LAST,
                            ebit DESC NULLS LAST, resultat_net DESC NULLS LAST, taux_d_endettement DESC NULLS LAST,
                            ratio_de_liquidite DESC NULLS LAST, ratio_de_vetuste DESC NULLS LAST,
                            autonomie_financiere DESC NULLS LAST, poids_bfr_exploitation_sur_ca DESC NULLS LAST,
                            couverture_des_interets DESC NULLS LAST, caf_sur_ca DESC NULLS LAST,
                            capacite_de_remboursement DESC NULLS LAST, marge_ebe DESC NULLS LAST,
                            resultat_courant_avant_impots_sur_ca DESC NULLS LAST,
                            poids_bfr_exploitation_sur_ca_jours DESC NULLS LAST, rotation_des_stocks_jours DESC NULLS LAST,
                            credit_clients_jours DESC NULLS LAST, credit_fournisseurs_jours DESC NULLS LAST,
                            type_bilan DESC NULLS LAST, confidentiality DESC NULLS LAST, extraction_date DESC NULLS LAST
           ) AS rank_in_version
    FROM complete_ratios
),
clean_ratios AS (
    SELECT * EXCLUDE (rank_in_version) FROM ranked_ratios
    WHERE rank_in_version = 1 AND extraction_timestamp = (SELECT v FROM current_version)
),
clean_ratios_by_version AS (
    SELECT * EXCLUDE (rank_in_version) FROM ranked_ratios
    WHERE rank_in_version = 1 AND extraction_timestamp IS NOT NULL
)
