SELECT p.path, p.batch_id, l.modification_time,
       (epoch_us(l.modification_time) - epoch_us(p.batch_ts)) / 3600000000.0 AS delay_hours
FROM parsed_landing_paths p JOIN landing_files l USING (path)
WHERE (epoch_us(l.modification_time) - epoch_us(p.batch_ts)) / 3600000000.0 > 24
