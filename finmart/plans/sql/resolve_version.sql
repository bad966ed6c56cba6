SELECT coalesce(max(extraction_timestamp) FILTER (WHERE extraction_timestamp = TIMESTAMPTZ '2025-09-01 02:00:00+00'),
                max(extraction_timestamp)) AS version
FROM ratios_inpi_raw
HAVING max(extraction_timestamp) IS NOT NULL
