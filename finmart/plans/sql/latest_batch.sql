SELECT max(batch_id) AS batch_id FROM parsed_landing_paths HAVING max(batch_id) IS NOT NULL
