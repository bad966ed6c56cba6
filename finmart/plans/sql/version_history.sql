SELECT CAST(rank AS INTEGER) AS rank, version, strftime(version, '%Y-%m-%d %H:%M:%S') AS timestamp_text,
       strftime(version, '%Y-%m-%d') AS date_text, strftime(version, '%H:%M:%S') AS time_text,
       CASE WHEN rank = 1 THEN 'Plus récent' ELSE 'Disponible' END AS status, total_versions
FROM (
    SELECT version, row_number() OVER (ORDER BY version DESC) AS rank, count(*) OVER () AS total_versions
    FROM (SELECT DISTINCT extraction_timestamp AS version FROM ratios_inpi_raw WHERE extraction_timestamp IS NOT NULL)
)
WHERE rank <= 10
