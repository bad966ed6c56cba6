"""Jobs for monitoring: versions, row counts, data quality and the landing area."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.classify import null_safe_differs
from ..operators import history, landing, quality, versions
from ..operators.cleaning import clean_companies, clean_ratios, complete_companies, latest_per_key
from ..schemas import COMPANY_ATTRIBUTES, FILING_KEY, RATIO_AMOUNTS, RATIO_MEASURES, SIREN
from ..sources.ingest import NoBatchError
from ..sources.tables import RATIOS_RAW, REGISTER_RAW, landing_files, ratios_raw, register_raw
from . import context

# --- versions -------------------------------------------------------------------


def list_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the ratio history, newest first."""
    return versions.list_versions(ratios_raw(spark, data_dir))


def resolve_version_job(spark: SparkSession, data_dir: str, requested: str | None = "2025-09-01T02:00:00") -> DataFrame:
    """The requested version if present, else the newest, as one row."""
    return versions.resolved_version_frame(ratios_raw(spark, data_dir), requested)


def version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest versions with rank, texts, status and total."""
    return versions.version_history(ratios_raw(spark, data_dir), 10)


def version_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per version in each history and whether the version can build a mart."""
    return versions.version_coverage(ratios_raw(spark, data_dir), register_raw(spark, data_dir))


def version_changes(ratios: DataFrame) -> DataFrame:
    """Filings added, removed or revised between the two newest versions' clean ratios."""
    newest = versions.newest_versions(ratios, 2)
    if len(newest) < 2:
        return ratios.sparkSession.createDataFrame([], "siren string, date_cloture_exercice date, change string")
    b, a = newest
    compared = RATIO_AMOUNTS + RATIO_MEASURES + ["type_bilan"]
    old = clean_ratios(ratios, a).select(*FILING_KEY, *[F.col(c).alias(f"a_{c}") for c in compared], F.lit(True).alias("_in_a"))
    new = clean_ratios(ratios, b).select(*FILING_KEY, *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("_in_b"))
    both = old.join(new, FILING_KEY, "full_outer")
    differs = None
    for c in compared:
        d = null_safe_differs(F.col(f"a_{c}"), F.col(f"b_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select(*FILING_KEY, change.alias("change")).where(F.col("change").isNotNull())


def version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings added, removed or revised between the two newest versions of the clean ratios."""
    return version_changes(ratios_raw(spark, data_dir))


def register_version_changes(register: DataFrame) -> DataFrame:
    """Companies added, removed or changed between the two newest register versions."""
    newest = versions.newest_versions(register, 2)
    schema = "siren string, change string, changed_columns array<string>"
    if len(newest) < 2:
        return register.sparkSession.createDataFrame([], schema)
    b, a = newest
    old = clean_companies(register, a).select(SIREN, *[F.col(c).alias(f"a_{c}") for c in COMPANY_ATTRIBUTES], F.lit(True).alias("_in_a"))
    new = clean_companies(register, b).select(SIREN, *[F.col(c).alias(f"b_{c}") for c in COMPANY_ATTRIBUTES], F.lit(True).alias("_in_b"))
    both = old.join(new, SIREN, "full_outer")
    names = F.array(
        *[F.when(null_safe_differs(F.col(f"a_{c}"), F.col(f"b_{c}")), F.lit(c)) for c in COMPANY_ATTRIBUTES]
    )
    changed = F.filter(names, lambda x: x.isNotNull())
    out = both.select(
        SIREN,
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .alias("change"),
        F.when(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def register_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies added, removed or changed, with the changed labels named, between the two newest register versions."""
    return register_version_changes(register_raw(spark, data_dir))


# --- counts -----------------------------------------------------------------------


COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def count_or_zero(spark: SparkSession, name: str, load) -> DataFrame:
    """One row: the table's row count, or 0 when it is missing or its files cannot be read."""
    try:
        rows = load().count()
    except (PySparkException, Py4JJavaError):
        rows = 0
    return spark.createDataFrame([(name, rows)], COUNT_SCHEMA)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both histories over all versions and of the current KPI mart; unreadable tables count 0."""
    parts = [
        count_or_zero(spark, RATIOS_RAW, lambda: ratios_raw(spark, data_dir)),
        count_or_zero(spark, REGISTER_RAW, lambda: register_raw(spark, data_dir)),
        count_or_zero(spark, "v_kpi_mart", lambda: context.current_mart(spark, data_dir)),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unstamped_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded without a batch stamp, per history table."""
    return quality.unstamped_rows({RATIOS_RAW: ratios_raw(spark, data_dir), REGISTER_RAW: register_raw(spark, data_dir)})


# --- data quality -----------------------------------------------------------------


def duplicate_filing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and closing-date keys with several complete rows in one version, with distinct-row counts."""
    return quality.duplicate_filing_keys(ratios_raw(spark, data_dir))


def repeated_load_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per stamp in both histories, the trace of a batch loaded twice."""
    return quality.repeated_rows(ratios_raw(spark, data_dir), RATIOS_RAW).unionByName(
        quality.repeated_rows(register_raw(spark, data_dir), REGISTER_RAW)
    )


def orphan_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean filings the mart loses because their company has no clean record, and why."""
    v = context.current_version(spark, data_dir)
    register = register_raw(spark, data_dir)
    return quality.orphan_filings(
        clean_ratios(ratios_raw(spark, data_dir), v), clean_companies(register, v), versions.at_version(register, v)
    )


def unmatched_activity_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean companies whose activity code maps to no sector, by prefix and nomenclature."""
    v = context.current_version(spark, data_dir)
    valid = latest_per_key(complete_companies(versions.at_version(register_raw(spark, data_dir), v)), [SIREN])
    return quality.unmatched_activity_codes(valid)


def unrecognised_register_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register codes outside the recognised lists at the current version, counted per column and value."""
    v = context.current_version(spark, data_dir)
    return quality.unrecognised_register_codes(versions.at_version(register_raw(spark, data_dir), v))


def siren_format_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers that are not nine digits in either history, with the zero-padded repair."""
    return quality.siren_format_issues({RATIOS_RAW: ratios_raw(spark, data_dir), REGISTER_RAW: register_raw(spark, data_dir)})


def mart_exclusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean filings with a clean company, counted by why the mart drops them (or 'kept')."""
    return quality.mart_exclusion_reasons(
        context.current_clean_ratios(spark, data_dir), context.current_clean_companies(spark, data_dir)
    )


# --- landing area -------------------------------------------------------------------


def scan_landing_job(spark: SparkSession, data_dir: str, month: str | None = "2025-12") -> DataFrame:
    """Objects of the landing area's 2025-12 month folder, folder entries excluded."""
    return landing.scan_landing(landing_files(spark, data_dir), month)


def parse_landing_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed file paths that follow the naming rule, split into source, folder, batch date, time and timestamp."""
    return landing.parse_landing_paths(landing_files(spark, data_dir))


def malformed_landing_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects whose names the loader cannot use."""
    return landing.malformed_landing_paths(landing_files(spark, data_dir))


def list_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files per batch, newest batch first."""
    return landing.list_batches(landing.landed_files(landing_files(spark, data_dir)))


def required(batches: DataFrame, otherwise: str) -> DataFrame:
    """`batches`, or `NoBatchError` when there are none."""
    if batches.isEmpty():
        raise NoBatchError(otherwise)
    return batches


def latest_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed batch id; fails when nothing has landed."""
    return required(landing.latest_batch(landing.landed_files(landing_files(spark, data_dir))), "no landed batch")


def latest_batch_on_date_job(spark: SparkSession, data_dir: str, day: str = "2025-12-01") -> DataFrame:
    """The newest landed batch of 2025-12-01 inside its month folder; fails when that day has none."""
    files = landing.landed_files(landing_files(spark, data_dir))
    return required(landing.latest_batch_on(files, day), f"no landed batch on {day}")


def batch_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the newest batch inside its month folder."""
    files = landing.landed_files(landing_files(spark, data_dir))
    return landing.batch_files_of(files, landing.latest_batch(files))


def recent_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest batch texts in landed names with their date and clock time, as the console shows them."""
    return landing.recent_batches(landing_files(spark, data_dir), 20)


def count_files_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects per source and their total, as the console counts them."""
    return landing.count_files_by_source(landing_files(spark, data_dir))


def late_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files written more than a day after the batch time in their name."""
    return landing.late_landed_files(landing_files(spark, data_dir))


def register_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per register version, with those entering, leaving and newly ceased."""
    return history.register_churn(register_raw(spark, data_dir))
