SELECT siren, extraction_timestamp, missing, placeholder_activity FROM (
    SELECT siren, extraction_timestamp,
           list_filter([
               CASE WHEN siren IS NULL THEN 'siren' END,
               CASE WHEN trancheEffectifsUniteLegale IS NULL THEN 'trancheEffectifsUniteLegale' END,
               CASE WHEN categorieEntreprise IS NULL THEN 'categorieEntreprise' END,
               CASE WHEN etatAdministratifUniteLegale IS NULL THEN 'etatAdministratifUniteLegale' END,
               CASE WHEN categorieJuridiqueUniteLegale IS NULL THEN 'categorieJuridiqueUniteLegale' END,
               CASE WHEN activitePrincipaleUniteLegale IS NULL THEN 'activitePrincipaleUniteLegale' END,
               CASE WHEN nomenclatureActivitePrincipaleUniteLegale IS NULL THEN 'nomenclatureActivitePrincipaleUniteLegale' END,
               CASE WHEN economieSocialeSolidaireUniteLegale IS NULL THEN 'economieSocialeSolidaireUniteLegale' END
           ], lambda x: x IS NOT NULL) AS missing,
           coalesce(substr(activitePrincipaleUniteLegale, 1, 2) = '00', false) AS placeholder_activity
    FROM stock_entreprises_raw
)
WHERE len(missing) > 0 OR placeholder_activity
