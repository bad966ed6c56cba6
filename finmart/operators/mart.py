"""The KPI mart: clean filings with KPIs and growth, joined to clean company labels.

Plan shape: the ratio history is scanned with the version predicate pushed
into Parquet; complete filings are reduced to one per (company, closing
date) with a partial top-1 before the shuffle; the growth window then
partitions the de-duplicated filings by company. The register is reduced to
one record per company the same way. Both sides arrive hash-partitioned by
company, so the join adds no shuffle of the filings; adaptive execution
turns it into a broadcast join at run time only when the company side is
measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..schemas import COMPANY_ATTRIBUTES, FILING_KEY, GROWTH_COLUMNS, KPI_COLUMNS, RATIO_COLUMNS, SIREN, STAMP_TS
from .cleaning import clean_companies, clean_ratios, complete_companies, complete_ratios, latest_per_key, with_company_labels
from .growth import with_growth
from .kpis import with_kpis


def filings_with_kpis(ratios_raw: DataFrame, version_us: int | None = None) -> DataFrame:
    """Clean filings with the 24 KPIs and the four growth columns, before any period filter."""
    return with_growth(with_kpis(clean_ratios(ratios_raw, version_us)))


def reporting_period(df: DataFrame, start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    """Closing dates from `start` to `end`, both included."""
    return df.where(F.col("date_cloture_exercice").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def non_negative_revenue(df: DataFrame) -> DataFrame:
    """Filings with revenue of zero or more."""
    return df.where(F.col("chiffre_d_affaires") >= 0)


def join_companies(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Filings joined to their company's labels; filings without a clean company drop out."""
    labels = companies.select(SIREN, *COMPANY_ATTRIBUTES)
    return facts.join(labels, SIREN, "inner")


def mart_columns(df: DataFrame, fact_columns: list[str]) -> DataFrame:
    """The mart's column order: filing, KPIs, growth, then company labels."""
    return df.select(*fact_columns, *KPI_COLUMNS, *GROWTH_COLUMNS, *COMPANY_ATTRIBUTES)


def kpi_mart(
    ratios_raw: DataFrame,
    register_raw: DataFrame,
    version_us: int | None = None,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
) -> DataFrame:
    """The 61-column KPI mart at one version; with no version, over the whole history.

    The register is pinned to the same version as the ratios.
    """
    facts = filings_with_kpis(ratios_raw, version_us)
    fact_columns = [c for c in facts.columns if c not in KPI_COLUMNS and c not in GROWTH_COLUMNS]
    joined = join_companies(facts, clean_companies(register_raw, version_us))
    return mart_columns(non_negative_revenue(reporting_period(joined, start, end)), fact_columns)


def kpi_marts(ratios_raw: DataFrame, register_raw: DataFrame) -> DataFrame:
    """The marts of all versions at once; a row's stamp is its version.

    Each version's rows equal `kpi_mart` at that version, but both histories are read only once.
    """
    stamped = lambda df: df.where(F.col(STAMP_TS).isNotNull())
    filings = latest_per_key(complete_ratios(stamped(ratios_raw.select(*RATIO_COLUMNS))), [*FILING_KEY, STAMP_TS])
    companies = with_company_labels(latest_per_key(complete_companies(stamped(register_raw)), [SIREN, STAMP_TS]))
    joined = with_growth(with_kpis(filings), STAMP_TS).join(companies.select(SIREN, STAMP_TS, *COMPANY_ATTRIBUTES), [SIREN, STAMP_TS])
    return mart_columns(non_negative_revenue(reporting_period(joined)), RATIO_COLUMNS)
