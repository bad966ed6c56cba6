SELECT DISTINCT extraction_timestamp AS version FROM ratios_inpi_raw WHERE extraction_timestamp IS NOT NULL
ORDER BY version DESC
