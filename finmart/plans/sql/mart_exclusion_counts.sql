SELECT CASE WHEN date_cloture_exercice < DATE '2000-01-01' THEN 'before_period'
            WHEN date_cloture_exercice > DATE '2025-12-31' THEN 'after_period'
            WHEN chiffre_d_affaires < 0 THEN 'negative_revenue' ELSE 'kept' END AS reason,
       count(*) AS filings
FROM clean_ratios
WHERE siren IN (SELECT siren FROM clean_companies)
GROUP BY 1
