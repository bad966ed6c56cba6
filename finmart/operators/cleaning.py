"""Cleaning of the two histories: completeness filters, labels and de-duplication.

Order matters and is part of the result: the version and completeness
filters run first, then de-duplication, so over the whole history an older
complete row beats a newer incomplete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classify import all_not_null
from ..functions.codes import company_label_columns, is_placeholder_activity
from ..schemas import (
    BATCH_ID,
    COMPANY_COLUMNS,
    FILING_KEY,
    LANDED_FILE,
    REGISTER_REQUIRED,
    REGISTER_USED,
    RATIO_REQUIRED,
    SIREN,
    STAMP_TS,
)
from .versions import at_version


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in `cols` is non-NULL (NaN counts as present)."""
    return df.where(all_not_null(cols))


def newest_first(tiebreak: Sequence[str]) -> list[Column]:
    """Newest stamp first, unstamped rows last, then `tiebreak` columns descending."""
    return [F.col(STAMP_TS).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def latest_per_key(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the newest stamp, ties broken by `tiebreak` (default: every other column).

    Planned as a top-1 window; Spark inserts a partial top-1 before the shuffle,
    so repeated rows of a hot key are reduced on the map side.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != STAMP_TS]
    w = Window.partitionBy(*keys).orderBy(*newest_first(tiebreak))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def storage_free(df: DataFrame) -> DataFrame:
    """Drop the storage-only columns of histories written by this library."""
    return df.drop(BATCH_ID, LANDED_FILE)


def complete_ratios(df: DataFrame) -> DataFrame:
    """Filings with all 22 required values present."""
    return require_not_null(df, RATIO_REQUIRED)


def clean_ratios(ratios_raw: DataFrame, version_us: int | None = None) -> DataFrame:
    """Complete filings at the version (all history without one), newest per company and closing date.

    Every input column is kept, in input order.
    """
    df = storage_free(ratios_raw)
    return latest_per_key(complete_ratios(at_version(df, version_us)), FILING_KEY)


def valid_companies(df: DataFrame) -> DataFrame:
    """Register rows with the values a company record needs and a real activity code."""
    return require_not_null(df, REGISTER_REQUIRED).where(~is_placeholder_activity("activitePrincipaleUniteLegale"))


def complete_companies(df: DataFrame) -> DataFrame:
    """Valid register rows, with the columns that a company record uses."""
    return valid_companies(df.select(*REGISTER_USED))


def with_company_labels(df: DataFrame) -> DataFrame:
    """Add legal form, sector, headcount, size, social-economy and status labels."""
    return df.select("*", *[expr.alias(name) for name, expr in company_label_columns().items()])


def clean_companies(register_raw: DataFrame, version_us: int | None = None) -> DataFrame:
    """Valid register records at the version (all history without one), newest per company, labelled.

    De-duplication runs on the raw codes before labelling, which gives the
    same rows as labelling first (labels are functions of the codes) while
    labelling only the survivors.
    """
    df = complete_companies(at_version(register_raw, version_us))
    return with_company_labels(latest_per_key(df, [SIREN])).select(*COMPANY_COLUMNS)


def retain_history(df: DataFrame, keys: Sequence[str], keep_all: bool = False) -> DataFrame:
    """Every stored version of each key, or only its newest (the default)."""
    return df if keep_all else latest_per_key(df, keys)
