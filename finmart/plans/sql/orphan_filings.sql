SELECT r.siren, r.date_cloture_exercice, r.chiffre_d_affaires,
       CASE WHEN r.siren IN (SELECT siren FROM stock_entreprises_raw
                             WHERE extraction_timestamp = (SELECT v FROM current_version) AND siren IS NOT NULL)
            THEN 'rejected' ELSE 'absent' END AS reason
FROM clean_ratios r
WHERE r.siren NOT IN (SELECT siren FROM clean_companies)
