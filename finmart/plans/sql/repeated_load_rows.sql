SELECT 'ratios_inpi_raw' AS table_name, extraction_timestamp, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ratios_inpi_raw d
                              WHERE d.extraction_timestamp IS NOT DISTINCT FROM r.extraction_timestamp)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratios_inpi_raw d
                              WHERE d.extraction_timestamp IS NOT DISTINCT FROM r.extraction_timestamp)) AS repeated_rows
FROM ratios_inpi_raw r GROUP BY extraction_timestamp
UNION ALL
SELECT 'stock_entreprises_raw', extraction_timestamp, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_entreprises_raw d
                              WHERE d.extraction_timestamp IS NOT DISTINCT FROM s.extraction_timestamp)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_entreprises_raw d
                              WHERE d.extraction_timestamp IS NOT DISTINCT FROM s.extraction_timestamp))
FROM stock_entreprises_raw s GROUP BY extraction_timestamp
