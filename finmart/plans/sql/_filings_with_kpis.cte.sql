filings_with_kpis AS (
    SELECT r.*,
           CASE WHEN chiffre_d_affaires = 0 THEN NULL ELSE CAST(marge_brute AS DOUBLE) / chiffre_d_affaires END
               AS marge_brute_sur_ca,
           CASE WHEN chiffre_d_affaires = 0 THEN NULL ELSE CAST(resultat_net AS DOUBLE) / chiffre_d_affaires END
               AS resultat_net_sur_ca,
           CASE WHEN marge_ebe < 0 THEN '<0%' WHEN marge_ebe < 5 THEN '0–5%' WHEN marge_ebe < 10 THEN '5–10%'
                WHEN marge_ebe < 15 THEN '10–15%' WHEN marge_ebe < 20 THEN '15–20%' ELSE '>20%' END
               AS classe_marge_ebe,
           CASE WHEN taux_d_endettement IS NULL OR autonomie_financiere IS NULL THEN 'NON CLASSE'
                WHEN taux_d_endettement <= 80 AND autonomie_financiere >= 25 THEN 'SAIN'
                WHEN taux_d_endettement <= 150 AND autonomie_financiere >= 15 THEN 'VIGILANCE'
                ELSE 'RISQUE ÉLEVÉ' END AS zone_solvabilite,
           coalesce(taux_d_endettement > 80, false) AS alerte_endettement_flag,
           coalesce(autonomie_financiere < 20, false) AS alerte_autonomie_flag,
           coalesce(taux_d_endettement > 80, false) OR coalesce(autonomie_financiere < 20, false) AS alerte_solvabilite,
           CASE WHEN ratio_de_liquidite IS NULL THEN 'NON CLASSE' WHEN ratio_de_liquidite < 1 THEN 'RISQUE'
                WHEN ratio_de_liquidite < 1.5 THEN 'VIGILANCE' ELSE 'CONFORTABLE' END AS zone_liquidite,
           coalesce(ratio_de_liquidite < 1, false) AS alerte_liquidite_flag,
           CASE WHEN caf_sur_ca IS NULL THEN 'NON CLASSE' WHEN caf_sur_ca < 2 THEN '<2%' WHEN caf_sur_ca < 4 THEN '2–4%'
                WHEN caf_sur_ca < 6 THEN '4–6%' WHEN caf_sur_ca < 8 THEN '6–8%' ELSE '>8%' END AS classe_caf_sur_ca,
           CASE WHEN capacite_de_remboursement IS NULL THEN 'NON CLASSE'
                WHEN capacite_de_remboursement <= 3 THEN 'CONFORTABLE'
                WHEN capacite_de_remboursement <= 5 THEN 'VIGILANCE' ELSE 'RISQUE' END AS zone_capacite_remboursement,
           rotation_des_stocks_jours + credit_clients_jours - credit_fournisseurs_jours
               AS cycle_conversion_tresorerie_jours,
           CASE WHEN poids_bfr_exploitation_sur_ca_jours IS NULL THEN 'NON CLASSE'
                WHEN poids_bfr_exploitation_sur_ca_jours < 0 THEN 'BFR NÉGATIF (RESSOURCE)'
                WHEN poids_bfr_exploitation_sur_ca_jours <= 30 THEN 'MODÉRÉ'
                WHEN poids_bfr_exploitation_sur_ca_jours <= 60 THEN 'ÉLEVÉ' ELSE 'TRÈS ÉLEVÉ' END AS zone_bfr_jours,
           coalesce(poids_bfr_exploitation_sur_ca_jours > 60, false) AS alerte_bfr,
           CASE WHEN poids_bfr_exploitation_sur_ca_jours < -10 THEN '<-10 j'
                WHEN poids_bfr_exploitation_sur_ca_jours < 0 THEN '-10–0 j'
                WHEN poids_bfr_exploitation_sur_ca_jours < 20 THEN '0–20 j'
                WHEN poids_bfr_exploitation_sur_ca_jours < 40 THEN '20–40 j' ELSE '>40 j' END AS classe_bfr_jours,
           CASE WHEN rotation_des_stocks_jours IS NULL THEN 'NON CLASSE' WHEN rotation_des_stocks_jours <= 30 THEN 'RAPIDE'
                WHEN rotation_des_stocks_jours <= 60 THEN 'NORMAL' ELSE 'LENT' END AS zone_rotation_stocks,
           CASE WHEN credit_clients_jours IS NULL THEN 'NON CLASSE' WHEN credit_clients_jours <= 30 THEN 'COURT'
                WHEN credit_clients_jours <= 60 THEN 'NORMAL' ELSE 'LONG' END AS zone_credit_clients,
           CASE WHEN credit_fournisseurs_jours IS NULL THEN 'NON CLASSE' WHEN credit_fournisseurs_jours <= 30 THEN 'COURT'
                WHEN credit_fournisseurs_jours <= 60 THEN 'NORMAL' ELSE 'LONG' END AS zone_credit_fournisseurs,
           coalesce(resultat_net < 0, false) AS alerte_resultat_net_negatif,
           coalesce(capacite_de_remboursement > 5, false) AS alerte_remboursement_flag,
           CAST(coalesce(CAST(taux_d_endettement > 150 AS INTEGER), 0) + coalesce(CAST(autonomie_financiere < 15 AS INTEGER), 0)
                + coalesce(CAST(ratio_de_liquidite < 1 AS INTEGER), 0) + coalesce(CAST(capacite_de_remboursement > 5 AS INTEGER), 0)
                + coalesce(CAST(poids_bfr_exploitation_sur_ca_jours > 60 AS INTEGER), 0) AS BIGINT) AS nb_alertes_dures
    FROM clean_ratios r
),
filings_scored AS (
    SELECT *, CAST(least(100, 20 * nb_alertes_dures) AS BIGINT) AS score_risque_simple FROM filings_with_kpis
),
filings_classed AS (
    SELECT *,
           CASE WHEN score_risque_simple IS NULL THEN 'NON CLASSE' WHEN score_risque_simple < 25 THEN 'FAIBLE'
                WHEN score_risque_simple < 60 THEN 'MOYEN' ELSE 'ÉLEVÉ' END AS classe_risque_globale,
           CASE WHEN score_risque_simple > 70 THEN 'Critique' WHEN score_risque_simple > 40 THEN 'Vigilance' ELSE 'OK' END
               AS signal_risque,
           lag(chiffre_d_affaires) OVER (PARTITION BY siren ORDER BY date_cloture_exercice) AS chiffre_d_affaires_n1,
           lag(resultat_net) OVER (PARTITION BY siren ORDER BY date_cloture_exercice) AS resultat_net_n1
    FROM filings_scored
),
filings_grown AS (
    SELECT *,
           CASE WHEN chiffre_d_affaires_n1 = 0 THEN NULL
                ELSE CAST(chiffre_d_affaires - chiffre_d_affaires_n1 AS DOUBLE) / chiffre_d_affaires_n1 * 100 END
               AS taux_croissance_ca,
           CASE WHEN resultat_net_n1 = 0 THEN NULL
                ELSE CAST(resultat_net - resultat_net_n1 AS DOUBLE) / resultat_net_n1 * 100 END
               AS taux_croissance_resultat_net
    FROM filings_classed
),
kpi_mart AS (
    SELECT f.siren, f.date_cloture_exercice, f.chiffre_d_affaires, f.marge_brute, f.ebe, f.ebit, f.resultat_net,
           f.taux_d_endettement, f.ratio_de_liquidite, f.ratio_de_vetuste, f.autonomie_financiere,
           f.poids_bfr_exploitation_sur_ca, f.couverture_des_interets, f.caf_sur_ca, f.capacite_de_remboursement,
           f.marge_ebe, f.resultat_courant_avant_impots_sur_ca, f.poids_bfr_exploitation_sur_ca_jours,
           f.rotation_des_stocks_jours, f.credit_clients_jours, f.credit_fournisseurs_jours, f.type_bilan,
           f.confidentiality, f.extraction_timestamp, f.extraction_date,
           f.marge_brute_sur_ca, f.resultat_net_sur_ca, f.classe_marge_ebe, f.zone_solvabilite,
           f.alerte_endettement_flag, f.alerte_autonomie_flag, f.alerte_solvabilite, f.zone_liquidite,
           f.alerte_liquidite_flag, f.classe_caf_sur_ca, f.zone_capacite_remboursement,
           f.cycle_conversion_tresorerie_jours, f.zone_bfr_jours, f.alerte_bfr, f.classe_bfr_jours,
           f.zone_rotation_stocks, f.zone_credit_clients, f.zone_credit_fournisseurs, f.alerte_resultat_net_negatif,
           f.alerte_remboursement_flag, f.nb_alertes_dures, f.score_risque_simple, f.classe_risque_globale,
           f.signal_risque, f.chiffre_d_affaires_n1, f.resultat_net_n1, f.taux_croissance_ca,
           f.taux_croissance_resultat_net,
           c.nomUniteLegale, c.categorieJuridique, c.sexeUniteLegale, c.secteur_activite, c.categorie_effectif,
           c.categorie_entreprise, c.ess_recodee, c.etat_administratif
    FROM filings_grown f
    JOIN clean_companies c ON f.siren = c.siren
    WHERE f.date_cloture_exercice BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
      AND f.chiffre_d_affaires >= 0
)
