SELECT siren, nomUniteLegale, categorieJuridique, sexeUniteLegale, secteur_activite, categorie_effectif,
       categorie_entreprise, ess_recodee, etat_administratif, extraction_timestamp, extraction_date
FROM clean_companies
