SELECT 'ratios_inpi_raw' AS table_name, count(*) AS row_count FROM ratios_inpi_raw
UNION ALL SELECT 'stock_entreprises_raw', count(*) FROM stock_entreprises_raw
UNION ALL SELECT 'v_kpi_mart', count(*) FROM kpi_mart
