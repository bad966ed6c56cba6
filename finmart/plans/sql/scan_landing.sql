SELECT path, length, modification_time FROM landing_files
WHERE starts_with(path, 'raw_data/2025-12/') AND NOT ends_with(path, '/')
