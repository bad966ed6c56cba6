SELECT max(batch_id) AS batch_id FROM parsed_landing_paths
WHERE starts_with(path, 'raw_data/2025-12/') AND starts_with(batch_id, '2025-12-01')
HAVING max(batch_id) IS NOT NULL
