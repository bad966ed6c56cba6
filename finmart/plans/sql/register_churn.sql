SELECT vs.v AS version,
       (SELECT count(*) FROM clean_companies_by_version p WHERE p.extraction_timestamp = vs.v) AS companies,
       (SELECT count(*) FROM clean_companies_by_version p WHERE p.extraction_timestamp = vs.v
          AND NOT EXISTS (SELECT 1 FROM clean_companies_by_version q
                          WHERE q.siren = p.siren AND q.extraction_timestamp = vs.prev_v)) AS entered,
       (SELECT count(*) FROM clean_companies_by_version q WHERE q.extraction_timestamp = vs.prev_v
          AND NOT EXISTS (SELECT 1 FROM clean_companies_by_version p
                          WHERE p.siren = q.siren AND p.extraction_timestamp = vs.v)) AS "left",
       (SELECT count(*) FROM clean_companies_by_version p
          JOIN clean_companies_by_version q ON q.siren = p.siren AND q.extraction_timestamp = vs.prev_v
          WHERE p.extraction_timestamp = vs.v AND p.etat_administratif = 'CESSÉ'
            AND q.etat_administratif <> 'CESSÉ') AS ceased
FROM (
    SELECT extraction_timestamp AS v, lag(extraction_timestamp) OVER (ORDER BY extraction_timestamp) AS prev_v
    FROM (SELECT DISTINCT extraction_timestamp FROM clean_companies_by_version)
) vs
