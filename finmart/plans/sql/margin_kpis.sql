SELECT siren, date_cloture_exercice, marge_brute_sur_ca, resultat_net_sur_ca, classe_marge_ebe,
       alerte_resultat_net_negatif
FROM filings_grown
