SELECT siren, extraction_timestamp AS valid_from,
       lead(extraction_timestamp) OVER (PARTITION BY siren ORDER BY extraction_timestamp) AS valid_to,
       lead(extraction_timestamp) OVER (PARTITION BY siren ORDER BY extraction_timestamp) IS NULL AS is_current,
       nomUniteLegale, categorieJuridique, sexeUniteLegale, secteur_activite, categorie_effectif,
       categorie_entreprise, ess_recodee, etat_administratif
FROM (
    SELECT *,
           lag(extraction_timestamp) OVER w IS NULL
           OR lag(nomUniteLegale) OVER w IS DISTINCT FROM nomUniteLegale
           OR lag(categorieJuridique) OVER w IS DISTINCT FROM categorieJuridique
           OR lag(sexeUniteLegale) OVER w IS DISTINCT FROM sexeUniteLegale
           OR lag(secteur_activite) OVER w IS DISTINCT FROM secteur_activite
           OR lag(categorie_effectif) OVER w IS DISTINCT FROM categorie_effectif
           OR lag(categorie_entreprise) OVER w IS DISTINCT FROM categorie_entreprise
           OR lag(ess_recodee) OVER w IS DISTINCT FROM ess_recodee
           OR lag(etat_administratif) OVER w IS DISTINCT FROM etat_administratif AS starts
    FROM clean_companies_by_version
    WINDOW w AS (PARTITION BY siren ORDER BY extraction_timestamp)
)
WHERE starts
