SELECT from_class, to_class, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share
FROM (
    SELECT classe_risque_globale AS from_class,
           lead(classe_risque_globale) OVER (PARTITION BY siren ORDER BY date_cloture_exercice) AS to_class
    FROM kpi_mart
)
WHERE to_class IS NOT NULL
GROUP BY from_class, to_class
