SELECT count(*) FILTER (WHERE contains(path, 'ratios_inpi')) AS ratios_inpi,
       count(*) FILTER (WHERE NOT contains(path, 'ratios_inpi') AND contains(path, 'stock_entreprises')) AS stock_entreprises,
       count(*) FILTER (WHERE contains(path, 'ratios_inpi') OR contains(path, 'stock_entreprises')) AS total
FROM landing_files
WHERE starts_with(path, 'raw_data/')
