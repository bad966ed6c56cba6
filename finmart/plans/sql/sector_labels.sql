SELECT siren, activitePrincipaleUniteLegale, secteur_activite FROM clean_companies
