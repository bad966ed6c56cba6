"""Analyses over the KPI mart: distributions, rankings, transitions and streaks.

Per-company sequences (previous filing, streaks, transitions) partition by
company over mart rows, which are unique per closing date, so a partition is
bounded by the calendar. Group-wide statistics use aggregations that combine
on the map side; no operator gathers a whole sector or year into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..schemas import ALERT_FLAGS, CLOSING_DATE, SIREN

SECTOR = "secteur_activite"
RISK_CLASS = "classe_risque_globale"

# Relative-error settings of the approximate aggregates: 1/10000 of the group
# size for quantiles, 1% standard error for distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def closing_year(c: str = CLOSING_DATE) -> Column:
    return F.year(F.col(c)).cast("int")


def _by_company() -> Window:
    return Window.partitionBy(SIREN).orderBy(CLOSING_DATE)


def risk_class_by_sector(mart: DataFrame) -> DataFrame:
    """Filings, distinct companies and within-sector share per (sector, risk class)."""
    counts = mart.groupBy(SECTOR, RISK_CLASS).agg(
        F.count("*").alias("filings"), F.countDistinct(SIREN).alias("companies")
    )
    # The window runs over the aggregated (sector, class) rows only.
    sector_total = F.sum("filings").over(Window.partitionBy(SECTOR))
    return counts.select(
        SECTOR,
        RISK_CLASS,
        "filings",
        "companies",
        (F.col("filings") / sector_total).cast("double").alias("share"),
    )


ALERT_RATE_NAMES = {
    "alerte_endettement_flag": "rate_endettement",
    "alerte_autonomie_flag": "rate_autonomie",
    "alerte_solvabilite": "rate_solvabilite",
    "alerte_liquidite_flag": "rate_liquidite",
    "alerte_bfr": "rate_bfr",
    "alerte_resultat_net_negatif": "rate_resultat_negatif",
    "alerte_remboursement_flag": "rate_remboursement",
}


def alert_rates_by_company_size(mart: DataFrame) -> DataFrame:
    """Share of filings raising each alert, per company size category."""
    rates = [
        (F.count_if(F.col(flag)) / F.count("*")).cast("double").alias(ALERT_RATE_NAMES[flag]) for flag in ALERT_FLAGS
    ]
    return mart.groupBy("categorie_entreprise").agg(F.count("*").alias("filings"), *rates)


def solvency_zone_by_year(mart: DataFrame) -> DataFrame:
    """Filings and total revenue per closing year and solvency zone."""
    return mart.groupBy(closing_year().alias("closing_year"), "zone_solvabilite").agg(
        F.count("*").alias("filings"), F.sum("chiffre_d_affaires").cast("bigint").alias("total_revenue")
    )


def sector_year_rollup(mart: DataFrame) -> DataFrame:
    """Totals per (sector, year), per sector and overall, in one rollup aggregation."""
    rolled = mart.rollup(SECTOR, closing_year().alias("closing_year")).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("filings"),
        F.sum("chiffre_d_affaires").cast("bigint").alias("total_revenue"),
        F.sum("resultat_net").cast("bigint").alias("total_net_income"),
        F.avg("marge_ebe").cast("double").alias("avg_marge_ebe"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("sector_year"))
        .when(F.col("_gid") == 1, F.lit("sector"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"), SECTOR, "closing_year", "filings", "total_revenue", "total_net_income", "avg_marge_ebe"
    )


def top_growth_by_sector_year(mart: DataFrame, n: int = 10) -> DataFrame:
    """The `n` highest revenue growths per (sector, closing year).

    A top-n window: Spark keeps only n rows per group on the map side before
    the shuffle, so a large group never reaches one task whole.
    """
    df = mart.where(F.col("taux_croissance_ca").isNotNull()).select(
        SECTOR, closing_year().alias("closing_year"), SIREN, CLOSING_DATE, "taux_croissance_ca"
    )
    w = Window.partitionBy(SECTOR, "closing_year").orderBy(
        F.col("taux_croissance_ca").desc(), F.col(SIREN).asc(), F.col(CLOSING_DATE).asc()
    )
    ranked = df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select(SECTOR, "closing_year", "position", SIREN, CLOSING_DATE, "taux_croissance_ca")


LATEST_KPI_COLUMNS = [
    SIREN,
    CLOSING_DATE,
    "chiffre_d_affaires",
    "resultat_net",
    "zone_solvabilite",
    "zone_liquidite",
    "score_risque_simple",
    RISK_CLASS,
    "signal_risque",
    SECTOR,
    "categorie_entreprise",
]


def latest_filing_per_company(mart: DataFrame) -> DataFrame:
    """Each company's mart row with the greatest closing date (top-1, reduced map-side)."""
    w = Window.partitionBy(SIREN).orderBy(F.col(CLOSING_DATE).desc())
    return mart.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def company_latest_kpis(mart: DataFrame) -> DataFrame:
    """Each company's latest mart filing with its headline risk indicators."""
    return latest_filing_per_company(mart.select(*LATEST_KPI_COLUMNS))


def deteriorating_companies(mart: DataFrame) -> DataFrame:
    """Mart rows whose risk score rose against the company's previous mart row."""
    w = _by_company()
    df = mart.select(
        SIREN,
        CLOSING_DATE,
        "score_risque_simple",
        F.lag(CLOSING_DATE).over(w).alias("previous_date"),
        F.lag("score_risque_simple").over(w).alias("previous_score"),
    )
    rose = df.where(F.col("previous_date").isNotNull() & (F.col("score_risque_simple") > F.col("previous_score")))
    return rose.select(
        SIREN,
        CLOSING_DATE,
        "previous_date",
        "previous_score",
        "score_risque_simple",
        (F.col("score_risque_simple") - F.col("previous_score")).alias("score_change"),
    )


def persistent_high_risk(mart: DataFrame, min_length: int = 3, risk_class: str = rules.HIGHEST_RISK_CLASS) -> DataFrame:
    """Runs of at least `min_length` consecutive mart rows of a company in `risk_class`.

    Gaps and islands: a run id is the running count of rows outside the class,
    so consecutive in-class rows share it.
    """
    w = _by_company()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_class = F.col(RISK_CLASS) == F.lit(risk_class)
    df = mart.select(SIREN, CLOSING_DATE, in_class.alias("_hit")).withColumn(
        "_run", F.sum(F.when(F.col("_hit"), 0).otherwise(1)).over(running)
    )
    runs = df.where("_hit").groupBy(SIREN, "_run").agg(
        F.min(CLOSING_DATE).alias("streak_start"),
        F.max(CLOSING_DATE).alias("streak_end"),
        F.count("*").alias("streak_length"),
    )
    return runs.where(F.col("streak_length") >= min_length).select(SIREN, "streak_start", "streak_end", "streak_length")


def risk_transitions(mart: DataFrame) -> DataFrame:
    """(from_class, to_class) counts over each mart row and the company's next mart row."""
    w = _by_company()
    pairs = mart.select(F.col(RISK_CLASS).alias("from_class"), F.lead(RISK_CLASS).over(w).alias("to_class"))
    return pairs.where(F.col("to_class").isNotNull()).groupBy("from_class", "to_class").agg(
        F.count("*").alias("transitions")
    )


def risk_transition_matrix(mart: DataFrame) -> DataFrame:
    """Risk-class moves between consecutive mart filings: counts and share of each origin class."""
    counts = risk_transitions(mart)
    # The window runs over the aggregated pairs: at most one row per class pair.
    out_total = F.sum("transitions").over(Window.partitionBy("from_class"))
    return counts.select(
        "from_class", "to_class", "transitions", (F.col("transitions") / out_total).cast("double").alias("share")
    )


def peer_percent_rank(
    df: DataFrame, groups: list[str], value: str, out: str = "pct_rank"
) -> DataFrame:
    """Percent rank of `value` within `groups`: (r - 1) / (n - 1), r = 1 + peers strictly below; 0 when n = 1.

    Computed from a histogram of distinct values per group: a running count
    over the histogram gives the number of peers below each value, joined back
    on (group, value). Group size never bounds a task; only the number of
    distinct values does.
    """
    hist = df.groupBy(*groups, value).agg(F.count("*").alias("_n_at"))
    by_value = Window.partitionBy(*groups).orderBy(value)
    below = F.sum("_n_at").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_n_at").over(Window.partitionBy(*groups))
    ranks = hist.select(
        *groups, value, F.coalesce(below, F.lit(0)).alias("_below"), total.alias("_n")
    ).select(
        *groups,
        value,
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(F.col("_below") / (F.col("_n") - 1))
        .cast("double")
        .alias(out),
    )
    return df.join(ranks, [*groups, value], "inner")


def margin_peer_rank(mart: DataFrame) -> DataFrame:
    """Percent rank of each filing's gross operating margin among its sector peers of the same year."""
    df = mart.select(SIREN, CLOSING_DATE, SECTOR, closing_year().alias("closing_year"), "marge_ebe")
    ranked = peer_percent_rank(df, [SECTOR, "closing_year"], "marge_ebe")
    return ranked.select(SIREN, CLOSING_DATE, SECTOR, "closing_year", "marge_ebe", "pct_rank")


def ceased_companies_recent_filings(mart: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Filings closing on or after `since` of companies whose status is ceased."""
    return mart.where(
        (F.col("etat_administratif") == F.lit(rules.CEASED)) & (F.col(CLOSING_DATE) >= F.lit(since).cast("date"))
    ).select(SIREN, CLOSING_DATE, "chiffre_d_affaires", SECTOR)


def cash_cycle_by_sector(mart: DataFrame) -> DataFrame:
    """Cash conversion cycle count, min, max, mean and exact median per sector.

    The exact median aggregates a value -> count map per group, so its memory
    follows the number of distinct day values, not the number of filings.
    """
    c = "cycle_conversion_tresorerie_jours"
    return (
        mart.where(F.col(c).isNotNull())
        .groupBy(SECTOR)
        .agg(
            F.count("*").alias("filings"),
            F.min(c).cast("double").alias("min_days"),
            F.max(c).cast("double").alias("max_days"),
            F.avg(c).cast("double").alias("avg_days"),
            F.percentile(F.col(c), F.lit(0.5)).cast("double").alias("median_days"),
        )
    )


def approx_margin_quartiles_by_sector(mart: DataFrame) -> DataFrame:
    """Quartiles of gross operating margin per sector, from mergeable quantile sketches."""
    q = F.percentile_approx("marge_ebe", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = (
        mart.where(F.col("marge_ebe").isNotNull())
        .groupBy(SECTOR)
        .agg(F.count("*").alias("filings"), q.alias("_q"))
    )
    return agg.select(
        SECTOR,
        "filings",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q2"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def approx_distinct_companies_by_sector(mart: DataFrame) -> DataFrame:
    """Distinct companies per (sector, closing year), from HyperLogLog++ sketches."""
    return mart.groupBy(SECTOR, closing_year().alias("closing_year")).agg(
        F.approx_count_distinct(SIREN, DISTINCT_RSD).cast("bigint").alias("companies")
    )


def approx_growth_median_by_sector_year(mart: DataFrame) -> DataFrame:
    """Median revenue growth per (sector, closing year), from quantile sketches."""
    g = "taux_croissance_ca"
    return (
        mart.where(F.col(g).isNotNull())
        .groupBy(SECTOR, closing_year().alias("closing_year"))
        .agg(
            F.count("*").alias("filings"),
            F.percentile_approx(g, 0.5, QUANTILE_ACCURACY).cast("double").alias("median_growth"),
        )
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first `n` rows for inspection, in key order when `order_by` is given.

    Planned as a top-n (each task keeps n rows), so the whole table is never
    sorted or gathered.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


BENCHMARK_RATIOS = ["marge_ebe", "taux_d_endettement", "autonomie_financiere", "ratio_de_liquidite", "caf_sur_ca"]


def sector_kpi_benchmarks(mart: DataFrame, ratios: list[str] | None = None) -> DataFrame:
    """Exact quartiles (linear interpolation) of headline ratios per sector and closing year.

    One row per (sector, year, ratio): filings with a value, q1, median, q3.
    Each exact percentile keeps a value -> count map per group, so memory
    follows the number of distinct values, and partial maps merge map-side.
    """
    ratios = ratios or BENCHMARK_RATIOS
    long = mart.select(
        SECTOR,
        closing_year().alias("closing_year"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).cast("double").alias("value")) for r in ratios])).alias("m"),
    ).select(SECTOR, "closing_year", "m.ratio", "m.value").where(F.col("value").isNotNull())
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy(SECTOR, "closing_year", "ratio").agg(F.count("*").alias("filings"), q.alias("_q"))
    return agg.select(
        SECTOR,
        "closing_year",
        "ratio",
        "filings",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
