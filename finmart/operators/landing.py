"""Queries over a listing of the landing area: one row per object with its path.

A listing comes from `landing_files`-shaped tables or from a real folder scan
(`sources.landing.scan_folder`); both carry `path`, `length` and
`modification_time`. Every function here is a filter, a projection or a
small aggregation over that listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.landing import is_folder_entry, parsed_name_columns

LANDING_ROOT = "raw_data"
PARSED_COLUMNS = ["path", "source", "year", "month", "date", "time", "batch_id", "batch_ts"]


def month_prefix(month: str | None, root: str = LANDING_ROOT) -> str:
    return f"{root}/{month}/" if month else f"{root}/"


def scan_landing(listing: DataFrame, month: str | None = None, root: str = LANDING_ROOT) -> DataFrame:
    """Objects under the root (or one month folder of it), folder entries excluded."""
    return listing.where(F.col("path").startswith(month_prefix(month, root)) & ~is_folder_entry("path")).select(
        "path", "length", "modification_time"
    )


def with_parsed_names(listing: DataFrame) -> DataFrame:
    cols = parsed_name_columns("path")
    return listing.select("*", *[e.alias(n) for n, e in cols.items()])


def parse_landing_paths(listing: DataFrame) -> DataFrame:
    """Paths that follow the landing-name rule, split into their parts; others are skipped."""
    parsed = with_parsed_names(listing.where(~is_folder_entry("path")))
    return parsed.where(F.col("batch_ts").isNotNull()).select(*PARSED_COLUMNS)


def malformed_landing_paths(listing: DataFrame) -> DataFrame:
    """Non-folder objects whose name the loader cannot use."""
    parsed = with_parsed_names(listing.where(~is_folder_entry("path")))
    return parsed.where(F.col("batch_ts").isNull()).select("path", "length")


def landed_files(listing: DataFrame, month: str | None = None) -> DataFrame:
    """Parsed files, optionally of one month folder."""
    files = parse_landing_paths(listing)
    if month:
        files = files.where(F.col("path").startswith(month_prefix(month)))
    return files


def list_batches(files: DataFrame) -> DataFrame:
    """Files per batch, newest batch first."""
    return files.groupBy("batch_id").agg(F.count("*").alias("file_count")).orderBy(F.col("batch_id").desc())


def latest_batch(files: DataFrame) -> DataFrame:
    """One row with the greatest batch id; no row when there is none."""
    return files.agg(F.max("batch_id").alias("batch_id")).where(F.col("batch_id").isNotNull())


def latest_batch_on(files: DataFrame, day: str) -> DataFrame:
    """The greatest batch id of that day within that day's month folder; no fallback to other days."""
    in_month = files.where(F.col("path").startswith(month_prefix(day[:7])))
    return latest_batch(in_month.where(F.col("batch_id").startswith(day)))


def batch_files(files: DataFrame, batch_id: str) -> DataFrame:
    """Files of exactly one batch inside the month folder its id names."""
    return files.where(
        (F.col("batch_id") == F.lit(batch_id)) & F.col("path").startswith(month_prefix(batch_id[:7]))
    ).select("path", "source")


def in_own_month(files: DataFrame) -> DataFrame:
    """Files that lie in the month folder their batch id names."""
    return files.where(F.col("path").startswith(F.concat(F.lit(f"{LANDING_ROOT}/"), F.substring("batch_id", 1, 7), F.lit("/"))))


def batch_files_of(files: DataFrame, batch: DataFrame) -> DataFrame:
    """Files of the batch given as a one-row DataFrame (`batch_id`), without collecting it."""
    chosen = batch.select("batch_id")
    return in_own_month(files.join(chosen, "batch_id", "left_semi")).select("path", "source")


def recent_batches(listing: DataFrame, n: int = 20) -> DataFrame:
    """The n greatest batch texts found in names, parsed loosely as the monitoring console does.

    The text between the first '__' and the next one, up to its first '.', must hold exactly one '_',
    splitting it into date and clock time; no calendar check is made.
    """
    text = F.split_part(F.split_part(F.col("path"), F.lit("__"), F.lit(2)), F.lit("."), F.lit(1))
    texts = (
        listing.where(F.col("path").contains("__"))
        .select(text.alias("batch_id"))
        .where(F.size(F.split("batch_id", "_")) == 2)
        .distinct()
    )
    top = texts.orderBy(F.col("batch_id").desc()).limit(n)
    parts = F.split("batch_id", "_")
    return top.select("batch_id", parts[0].alias("date"), F.translate(parts[1], "-", ":").alias("time"))


def count_files_by_source(listing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Objects whose path mentions each source, and their sum."""
    under = listing.where(F.col("path").startswith(f"{root}/"))
    ratios = F.col("path").contains("ratios_inpi")
    register = ~ratios & F.col("path").contains("stock_entreprises")
    counted = under.agg(F.count_if(ratios).alias("ratios_inpi"), F.count_if(register).alias("stock_entreprises"))
    return counted.select(
        "ratios_inpi", "stock_entreprises", (F.col("ratios_inpi") + F.col("stock_entreprises")).alias("total")
    )


def late_landed_files(listing: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files written more than `max_delay_hours` after the batch time in their name."""
    parsed = with_parsed_names(listing.where(~is_folder_entry("path"))).where(F.col("batch_ts").isNotNull())
    delay = (F.unix_micros("modification_time") - F.unix_micros("batch_ts")) / F.lit(3_600_000_000.0)
    return parsed.select("path", "batch_id", "modification_time", delay.cast("double").alias("delay_hours")).where(
        F.col("delay_hours") > max_delay_hours
    )
