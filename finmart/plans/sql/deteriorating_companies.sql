SELECT siren, date_cloture_exercice, previous_date, previous_score, score_risque_simple,
       score_risque_simple - previous_score AS score_change
FROM (
    SELECT siren, date_cloture_exercice, score_risque_simple,
           lag(date_cloture_exercice) OVER w AS previous_date, lag(score_risque_simple) OVER w AS previous_score
    FROM kpi_mart
    WINDOW w AS (PARTITION BY siren ORDER BY date_cloture_exercice)
)
WHERE previous_date IS NOT NULL AND score_risque_simple > previous_score
