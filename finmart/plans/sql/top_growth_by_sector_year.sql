SELECT secteur_activite, closing_year, position, siren, date_cloture_exercice, taux_croissance_ca
FROM (
    SELECT secteur_activite, CAST(year(date_cloture_exercice) AS INTEGER) AS closing_year, siren,
           date_cloture_exercice, taux_croissance_ca,
           CAST(row_number() OVER (PARTITION BY secteur_activite, year(date_cloture_exercice)
                                   ORDER BY taux_croissance_ca DESC, siren ASC, date_cloture_exercice ASC) AS INTEGER)
               AS position
    FROM kpi_mart
    WHERE taux_croissance_ca IS NOT NULL
)
WHERE position <= 10
