SELECT 'ratios_inpi_clean' AS table_name, count(*) AS row_count FROM clean_ratios
UNION ALL SELECT 'stock_entreprises_clean', count(*) FROM clean_companies
