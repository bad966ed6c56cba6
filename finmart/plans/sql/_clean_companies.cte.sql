valid_companies AS (
    SELECT siren, nomUniteLegale, categorieEntreprise, sexeUniteLegale, etatAdministratifUniteLegale,
           categorieJuridiqueUniteLegale, activitePrincipaleUniteLegale, nomenclatureActivitePrincipaleUniteLegale,
           economieSocialeSolidaireUniteLegale, trancheEffectifsUniteLegale, extraction_timestamp, extraction_date
    FROM stock_entreprises_raw
    WHERE siren IS NOT NULL AND trancheEffectifsUniteLegale IS NOT NULL AND categorieEntreprise IS NOT NULL
      AND etatAdministratifUniteLegale IS NOT NULL AND categorieJuridiqueUniteLegale IS NOT NULL
      AND activitePrincipaleUniteLegale IS NOT NULL AND nomenclatureActivitePrincipaleUniteLegale IS NOT NULL
      AND economieSocialeSolidaireUniteLegale IS NOT NULL
      AND substr(activitePrincipaleUniteLegale, 1, 2) <> '00'
),
company_codes AS (
    SELECT *,
           CAST(categorieJuridiqueUniteLegale AS VARCHAR) AS legal_text,
           CASE WHEN regexp_matches(substr(activitePrincipaleUniteLegale, 1, 2), '^[0-9][0-9]$')
                THEN CAST(substr(activitePrincipaleUniteLegale, 1, 2) AS INTEGER) END AS division
    FROM valid_companies
),
labelled_companies AS (
    SELECT siren, nomUniteLegale,
           CASE substr(legal_text, 1, 1)
               WHEN '0' THEN 'Organisme de placement collectif en valeurs mobilières sans personnalité morale'
               WHEN '1' THEN 'Entrepreneur individuel'
               WHEN '2' THEN 'Groupement de droit privé non doté de la personnalité morale'
               WHEN '3' THEN 'Personne morale de droit étranger'
               WHEN '4' THEN 'Personne morale de droit public soumise au droit commercial'
               WHEN '5' THEN 'Société commerciale'
               WHEN '6' THEN 'Autre personne morale immatriculée au RCS'
               WHEN '7' THEN 'Personne morale et organisme soumis au droit administratif'
               WHEN '8' THEN 'Organisme privé spécialisé'
               WHEN '9' THEN 'Groupement de droit privé'
               ELSE legal_text
           END AS categorieJuridique,
           sexeUniteLegale,
           CASE
               WHEN division BETWEEN 1 AND 3 OR division BETWEEN 5 AND 9 THEN 'Secteur primaire_Ressources naturelles'
               WHEN division BETWEEN 10 AND 33 OR division BETWEEN 35 AND 39 THEN 'Industrie, énergie & environnement'
               WHEN division BETWEEN 41 AND 43 THEN 'Bâtiment & infrastructures'
               WHEN division BETWEEN 45 AND 47 OR division BETWEEN 49 AND 53 OR division BETWEEN 55 AND 56
                   THEN 'Commerce, transport & tourisme'
               WHEN division BETWEEN 58 AND 66 OR division BETWEEN 68 AND 75
                   THEN 'Économie de la connaissance, finance & immobilier'
               WHEN division BETWEEN 77 AND 82 OR division BETWEEN 84 AND 88 OR division BETWEEN 90 AND 96
                   THEN 'Services publics, sociaux & à la population'
               WHEN division BETWEEN 97 AND 99 THEN 'Économie domestique & extraterritoriale'
               ELSE 'Non classé'
           END AS secteur_activite,
           CASE
               WHEN trancheEffectifsUniteLegale = '00' THEN 'Sans salarié'
               WHEN trancheEffectifsUniteLegale IN ('01', '02', '03') THEN '1 à 9 salariés'
               WHEN trancheEffectifsUniteLegale IN ('11', '12') THEN '10 à 49 salariés'
               WHEN trancheEffectifsUniteLegale IN ('21', '22') THEN '50 à 199 salariés'
               WHEN trancheEffectifsUniteLegale IN ('31', '32') THEN '200 à 499 salariés'
               WHEN trancheEffectifsUniteLegale IN ('41', '42') THEN '500 à 1999 salariés'
               WHEN trancheEffectifsUniteLegale IN ('51', '52', '53') THEN '2000 salariés et plus'
               ELSE 'Non renseigné'
           END AS categorie_effectif,
           CASE categorieEntreprise
               WHEN 'PME' THEN 'Petites et Moyennes Entreprises'
               WHEN 'ETI' THEN 'Entreprises de Taille Intermédiaire'
               WHEN 'GE' THEN 'Grandes Entreprises'
               ELSE categorieEntreprise
           END AS categorie_entreprise,
           CASE economieSocialeSolidaireUniteLegale WHEN 'N' THEN 'NON' WHEN 'O' THEN 'OUI'
               ELSE economieSocialeSolidaireUniteLegale END AS ess_recodee,
           CASE etatAdministratifUniteLegale WHEN 'A' THEN 'ACTIF' WHEN 'C' THEN 'CESSÉ'
               ELSE etatAdministratifUniteLegale END AS etat_administratif,
           extraction_timestamp, extraction_date,
           categorieJuridiqueUniteLegale, activitePrincipaleUniteLegale, nomenclatureActivitePrincipaleUniteLegale,
           categorieEntreprise, etatAdministratifUniteLegale, economieSocialeSolidaireUniteLegale,
           trancheEffectifsUniteLegale
    FROM company_codes
),
ranked_companies AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY siren ORDER BY extraction_timestamp DESC NULLS LAST, nomUniteLegale DESC NULLS LAST,
                   categorieEntreprise DESC NULLS LAST, sexeUniteLegale DESC NULLS LAST,
                   etatAdministratifUniteLegale DESC NULLS LAST, categorieJuridiqueUniteLegale DESC NULLS LAST,
                   activitePrincipaleUniteLegale DESC NULLS LAST, nomenclatureActivitePrincipaleUniteLegale DESC NULLS LAST,
                   economieSocialeSolidaireUniteLegale DESC NULLS LAST, trancheEffectifsUniteLegale DESC NULLS LAST,
                   extraction_date DESC NULLS LAST
           ) AS rank_history,
           row_number() OVER (
               PARTITION BY siren, extraction_timestamp ORDER BY nomUniteLegale DESC NULLS LAST,
                   categorieEntreprise DESC NULLS LAST, sexeUniteLegale DESC NULLS LAST,
                   etatAdministratifUniteLegale DESC NULLS LAST, categorieJuridiqueUniteLegale DESC NULLS LAST,
                   activitePrincipaleUniteLegale DESC NULLS LAST, nomenclatureActivitePrincipaleUniteLegale DESC NULLS LAST,
                   economieSocialeSolidaireUniteLegale DESC NULLS LAST, trancheEffectifsUniteLegale DESC NULLS LAST,
                   extraction_date DESC NULLS LAST
           ) AS rank_in_version
    FROM labelled_companies
),
clean_companies AS (
    SELECT * FROM ranked_companies
    WHERE rank_in_version = 1 AND extraction_timestamp = (SELECT v FROM current_version)
),
clean_companies_history AS (
    SELECT * FROM ranked_companies WHERE rank_history = 1
),
clean_companies_by_version AS (
    SELECT * FROM ranked_companies WHERE rank_in_version = 1 AND extraction_timestamp IS NOT NULL
)
