SELECT view_name, (SELECT max(extraction_timestamp) FROM ratios_inpi_raw) AS version, true AS ok
FROM (VALUES ('v_ratios_cleaned'), ('v_stock_cleaned'), ('v_kpi_mart')) AS v(view_name)
WHERE (SELECT max(extraction_timestamp) FROM ratios_inpi_raw) IS NOT NULL
