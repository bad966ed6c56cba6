SELECT siren, categorie_effectif, categorie_entreprise, ess_recodee, etat_administratif FROM clean_companies
