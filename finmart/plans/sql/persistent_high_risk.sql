SELECT siren, min(date_cloture_exercice) AS streak_start, max(date_cloture_exercice) AS streak_end,
       count(*) AS streak_length
FROM (
    SELECT siren, date_cloture_exercice, classe_risque_globale,
           row_number() OVER (PARTITION BY siren ORDER BY date_cloture_exercice)
           - row_number() OVER (PARTITION BY siren, classe_risque_globale = 'ÉLEVÉ' ORDER BY date_cloture_exercice) AS island
    FROM kpi_mart
)
WHERE classe_risque_globale = 'ÉLEVÉ'
GROUP BY siren, island
HAVING count(*) >= 3
