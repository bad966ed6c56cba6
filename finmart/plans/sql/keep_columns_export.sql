SELECT siren, date_cloture_exercice, chiffre_d_affaires, marge_brute, ebe, ebit, resultat_net, taux_d_endettement,
       ratio_de_liquidite, ratio_de_vetuste, autonomie_financiere, poids_bfr_exploitation_sur_ca,
       couverture_des_interets, caf_sur_ca, capacite_de_remboursement, marge_ebe,
       resultat_courant_avant_impots_sur_ca, poids_bfr_exploitation_sur_ca_jours, rotation_des_stocks_jours,
       credit_clients_jours, credit_fournisseurs_jours, type_bilan, confidentiality, extraction_timestamp,
       extraction_date, marge_brute_sur_ca, resultat_net_sur_ca, classe_marge_ebe, zone_solvabilite,
       alerte_endettement_flag, alerte_autonomie_flag, alerte_solvabilite, zone_liquidite, alerte_liquidite_flag,
       classe_caf_sur_ca, zone_capacite_remboursement, cycle_conversion_tresorerie_jours, zone_bfr_jours, alerte_bfr,
       classe_bfr_jours, zone_rotation_stocks, zone_credit_clients, zone_credit_fournisseurs,
       alerte_resultat_net_negatif, alerte_remboursement_flag, nb_alertes_dures, score_risque_simple,
       classe_risque_globale, signal_risque, chiffre_d_affaires_n1, resultat_net_n1, taux_croissance_ca,
       taux_croissance_resultat_net, nomUniteLegale, categorieJuridique, sexeUniteLegale, secteur_activite,
       categorie_effectif, categorie_entreprise, ess_recodee, etat_administratif
FROM kpi_mart
