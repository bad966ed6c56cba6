"""Period-over-period values: the previous clean filing of the same company.

"Previous" is the company's clean filing with the greatest earlier closing
date, whatever the gap in years. It is taken before the reporting-period and
revenue filters of the mart, so a dropped filing still serves as the base of
the next one.

The window is partitioned by company over de-duplicated filings, so a
partition holds at most one row per closing date of one company: its size is
bounded by the calendar, not by how many batches repeated the filing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CLOSING_DATE, SIREN


def by_company(*within: str) -> Window:
    return Window.partitionBy(SIREN, *within).orderBy(CLOSING_DATE)


def growth_rate(current: str, previous: Column) -> Column:
    """(current - previous) / previous * 100, NULL when previous is NULL or 0; the divisor is signed."""
    return F.try_divide((F.col(current) - previous).cast("double"), previous.cast("double")) * F.lit(100.0)


def with_growth(df: DataFrame, *within: str) -> DataFrame:
    """Add previous revenue and net income and the growth rates against them.

    Only filings that are alike in the columns `within` are compared.
    """
    w = by_company(*within)
    prev_revenue = F.lag("chiffre_d_affaires").over(w)
    prev_income = F.lag("resultat_net").over(w)
    staged = df.select("*", prev_revenue.alias("chiffre_d_affaires_n1"), prev_income.alias("resultat_net_n1"))
    return staged.select(
        "*",
        growth_rate("chiffre_d_affaires", F.col("chiffre_d_affaires_n1")).alias("taux_croissance_ca"),
        growth_rate("resultat_net", F.col("resultat_net_n1")).alias("taux_croissance_resultat_net"),
    )
