SELECT batch_id, split_part(batch_id, '_', 1) AS date, replace(split_part(batch_id, '_', 2), '-', ':') AS time
FROM (
    SELECT DISTINCT split_part(split_part(path, '__', 2), '.', 1) AS batch_id
    FROM landing_files
    WHERE contains(path, '__')
)
WHERE len(string_split(batch_id, '_')) = 2
ORDER BY batch_id DESC
LIMIT 20
