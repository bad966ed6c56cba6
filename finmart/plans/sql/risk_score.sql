SELECT siren, date_cloture_exercice, nb_alertes_dures, score_risque_simple, classe_risque_globale, signal_risque
FROM filings_grown
