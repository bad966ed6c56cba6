SELECT siren, categorieJuridiqueUniteLegale, categorieJuridique FROM clean_companies
