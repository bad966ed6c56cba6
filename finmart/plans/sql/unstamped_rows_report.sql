SELECT 'ratios_inpi_raw' AS table_name, count(*) FILTER (WHERE extraction_timestamp IS NULL) AS unstamped_rows,
       count(*) AS total_rows FROM ratios_inpi_raw
UNION ALL
SELECT 'stock_entreprises_raw', count(*) FILTER (WHERE extraction_timestamp IS NULL), count(*) FROM stock_entreprises_raw
