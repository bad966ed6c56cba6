SELECT siren, change, changed_columns FROM (
    SELECT coalesce(a.siren, b.siren) AS siren,
           CASE WHEN a.siren IS NULL THEN 'added' WHEN b.siren IS NULL THEN 'removed' END AS side_change,
           list_filter([
               CASE WHEN a.nomUniteLegale IS DISTINCT FROM b.nomUniteLegale THEN 'nomUniteLegale' END,
               CASE WHEN a.categorieJuridique IS DISTINCT FROM b.categorieJuridique THEN 'categorieJuridique' END,
               CASE WHEN a.sexeUniteLegale IS DISTINCT FROM b.sexeUniteLegale THEN 'sexeUniteLegale' END,
               CASE WHEN a.secteur_activite IS DISTINCT FROM b.secteur_activite THEN 'secteur_activite' END,
               CASE WHEN a.categorie_effectif IS DISTINCT FROM b.categorie_effectif THEN 'categorie_effectif' END,
               CASE WHEN a.categorie_entreprise IS DISTINCT FROM b.categorie_entreprise THEN 'categorie_entreprise' END,
               CASE WHEN a.ess_recodee IS DISTINCT FROM b.ess_recodee THEN 'ess_recodee' END,
               CASE WHEN a.etat_administratif IS DISTINCT FROM b.etat_administratif THEN 'etat_administratif' END
           ], lambda x: x IS NOT NULL) AS diffs,
           coalesce(side_change, CASE WHEN len(diffs) > 0 THEN 'changed' END) AS change,
           CASE WHEN side_change IS NULL THEN diffs ELSE []::VARCHAR[] END AS changed_columns
    FROM (SELECT * FROM clean_companies_by_version WHERE extraction_timestamp =
              (SELECT DISTINCT extraction_timestamp FROM stock_entreprises_raw WHERE extraction_timestamp IS NOT NULL
               ORDER BY 1 DESC LIMIT 1 OFFSET 1)) a
    FULL OUTER JOIN (SELECT * FROM clean_companies_by_version
                     WHERE extraction_timestamp = (SELECT max(extraction_timestamp) FROM stock_entreprises_raw)) b
        ON a.siren = b.siren
)
WHERE change IS NOT NULL
