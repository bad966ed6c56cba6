SELECT column_name, value, count(*) AS row_count
FROM (
    SELECT 'categorieEntreprise' AS column_name, categorieEntreprise AS value FROM stock_entreprises_raw
    WHERE extraction_timestamp = (SELECT v FROM current_version) AND categorieEntreprise NOT IN ('PME', 'ETI', 'GE')
    UNION ALL
    SELECT 'economieSocialeSolidaireUniteLegale', economieSocialeSolidaireUniteLegale FROM stock_entreprises_raw
    WHERE extraction_timestamp = (SELECT v FROM current_version) AND economieSocialeSolidaireUniteLegale NOT IN ('O', 'N')
    UNION ALL
    SELECT 'etatAdministratifUniteLegale', etatAdministratifUniteLegale FROM stock_entreprises_raw
    WHERE extraction_timestamp = (SELECT v FROM current_version) AND etatAdministratifUniteLegale NOT IN ('A', 'C')
    UNION ALL
    SELECT 'trancheEffectifsUniteLegale', trancheEffectifsUniteLegale FROM stock_entreprises_raw
    WHERE extraction_timestamp = (SELECT v FROM current_version)
      AND trancheEffectifsUniteLegale NOT IN ('00','01','02','03','11','12','21','22','31','32','41','42','51','52','53')
)
GROUP BY column_name, value
