SELECT v AS version, coalesce(r.n, 0) AS ratio_rows, coalesce(s.n, 0) AS register_rows,
       coalesce(r.n, 0) > 0 AND coalesce(s.n, 0) > 0 AS both_present, coalesce(r.n, 0) > 0 AS usable
FROM (SELECT extraction_timestamp AS v FROM ratios_inpi_raw UNION SELECT extraction_timestamp FROM stock_entreprises_raw) vs
LEFT JOIN (SELECT extraction_timestamp AS t, count(*) AS n FROM ratios_inpi_raw GROUP BY 1) r ON r.t = vs.v
LEFT JOIN (SELECT extraction_timestamp AS t, count(*) AS n FROM stock_entreprises_raw GROUP BY 1) s ON s.t = vs.v
WHERE v IS NOT NULL
