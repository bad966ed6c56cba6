SELECT 'ratios_inpi' AS source, 'raw_data/2026-01/ratios_inpi__2026-01-10_08-00-00.parquet' AS path,
       count(*) AS rows_written, true AS ok FROM ratios_inpi_landed
UNION ALL
SELECT 'stock_entreprises', 'raw_data/2026-01/stock_entreprises__2026-01-10_08-00-00.parquet', count(*), true
FROM stock_entreprises_landed
