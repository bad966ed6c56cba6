parsed_landing_paths AS (
    SELECT path,
           regexp_extract(path, '__([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.(parquet|csv)$', 1) AS batch_id,
           try_strptime(regexp_extract(path, '__([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.(parquet|csv)$', 1),
                        '%Y-%m-%d_%H-%M-%S') AS batch_ts
    FROM landing_files
    WHERE NOT ends_with(path, '/')
      AND regexp_matches(path, '^.*?/[0-9]{4}-[0-9]{2}/.+?__[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.(parquet|csv)$')
      AND try_strptime(regexp_extract(path, '__([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.(parquet|csv)$', 1),
                       '%Y-%m-%d_%H-%M-%S') IS NOT NULL
)
