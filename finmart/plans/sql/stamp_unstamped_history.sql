SELECT * REPLACE (
           coalesce(extraction_timestamp, TIMESTAMPTZ '2025-12-01 14:30:15+00') AS extraction_timestamp,
           CASE WHEN extraction_timestamp IS NULL THEN DATE '2025-12-01' ELSE extraction_date END AS extraction_date)
FROM ratios_inpi_raw
