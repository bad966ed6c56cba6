SELECT substr(activitePrincipaleUniteLegale, 1, 2) AS prefix, nomenclatureActivitePrincipaleUniteLegale AS nomenclature,
       count(*) AS companies
FROM clean_companies
WHERE secteur_activite = 'Non classé'
GROUP BY 1, 2
