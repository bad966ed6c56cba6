"""Data versions: the distinct batch stamps of the ratio history.

A version is one distinct non-NULL `extraction_timestamp`. It is carried as
integer microseconds since the epoch so that it can be turned back into a
timestamp literal: filters on a literal are constant-folded and pushed into
the Parquet scan, where row-group statistics skip other batches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.timeutil import utc_format
from ..schemas import STAMP_TS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def version_literal(version_us: int) -> Column:
    """Timestamp literal of a version."""
    return F.timestamp_micros(F.lit(version_us))


def at_version(df: DataFrame, version_us: int | None) -> DataFrame:
    """Rows stamped exactly with the version; all history when there is none."""
    if version_us is None:
        return df
    return df.where(F.col(STAMP_TS) == version_literal(version_us))


def parse_version(text: str | None) -> int | None:
    """ISO-8601 date-time to epoch microseconds; naive times and 'Z' are UTC.

    None for absent or unparsable text.
    """
    if text is None:
        return None
    try:
        ts = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def list_versions(history: DataFrame) -> DataFrame:
    """Distinct non-NULL stamps, newest first, as column `version`."""
    return (
        history.where(F.col(STAMP_TS).isNotNull())
        .select(F.col(STAMP_TS).alias("version"))
        .distinct()
        .orderBy(F.col("version").desc())
    )


def newest_versions(history: DataFrame, n: int) -> list[int]:
    """The `n` newest versions as microseconds, newest first (a bounded collect)."""
    rows = (
        history.where(F.col(STAMP_TS).isNotNull())
        .select(F.unix_micros(F.col(STAMP_TS)).alias("v"))
        .distinct()
        .orderBy(F.col("v").desc())
        .limit(n)
        .collect()
    )
    return [r["v"] for r in rows]


def all_versions(history: DataFrame) -> list[int]:
    """Every version as microseconds, oldest first: one scalar per extraction run."""
    rows = history.where(F.col(STAMP_TS).isNotNull()).select(F.unix_micros(F.col(STAMP_TS)).alias("v")).distinct().collect()
    return sorted(r["v"] for r in rows)


def resolve_version(history: DataFrame, requested: str | None = None, strict: bool = False) -> int | None:
    """The requested version if the history has it, else the newest; None without versions.

    One aggregate pass reads only the stamp column. With `strict`, an unknown
    or unparsable request raises instead of falling back.
    """
    wanted = parse_version(requested)
    ts = F.unix_micros(F.col(STAMP_TS))
    aggs = [F.max(ts).alias("newest")]
    if wanted is not None:
        aggs.append(F.max(F.when(ts == F.lit(wanted), ts)).alias("hit"))
    row = history.agg(*aggs).first()
    hit = row["hit"] if wanted is not None else None
    if strict and requested is not None and hit is None:
        raise ValueError(f"version {requested!r} is not in the history")
    return hit if hit is not None else row["newest"]


def resolved_version_frame(history: DataFrame, requested: str | None = None) -> DataFrame:
    """`resolve_version` as a one-row DataFrame (no row without versions), computed in one job."""
    wanted = parse_version(requested)
    ts = F.col(STAMP_TS)
    newest = F.max(ts)
    if wanted is None:
        chosen = newest
    else:
        chosen = F.coalesce(F.max(F.when(ts == version_literal(wanted), ts)), newest)
    return history.agg(chosen.alias("version")).where(F.col("version").isNotNull())


def version_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The `n` newest versions with rank, formatted texts, status and the total count.

    The n newest stamps are collected (n scalars) and ranked by their position
    in that list; the total is a scalar subquery over the distinct stamps.
    """
    spark = history.sparkSession
    versions = history.where(F.col(STAMP_TS).isNotNull()).select(F.col(STAMP_TS).alias("version")).distinct()
    total = versions.agg(F.count("*")).scalar()
    newest = newest_versions(history, n)
    ranks = F.create_map(*[F.lit(x) for i, v in enumerate(newest) for x in (v, i + 1)]) if newest else None
    rank = ranks[F.unix_micros("version")] if ranks is not None else F.lit(None)
    ranked = versions.select("version", rank.cast("int").alias("rank")).where(F.col("rank").isNotNull())
    return ranked.select(
        "rank",
        "version",
        utc_format(F.col("version"), "yyyy-MM-dd HH:mm:ss", spark).alias("timestamp_text"),
        utc_format(F.col("version"), "yyyy-MM-dd", spark).alias("date_text"),
        utc_format(F.col("version"), "HH:mm:ss", spark).alias("time_text"),
        F.when(F.col("rank") == 1, F.lit(rules.NEWEST_VERSION_STATUS))
        .otherwise(F.lit(rules.OLDER_VERSION_STATUS))
        .alias("status"),
        total.cast("bigint").alias("total_versions"),
    ).orderBy("rank")


def version_coverage(ratios: DataFrame, register: DataFrame) -> DataFrame:
    """Rows per version in each history, and whether the version can build a mart."""
    r = ratios.where(F.col(STAMP_TS).isNotNull()).groupBy(F.col(STAMP_TS).alias("version")).agg(
        F.count("*").alias("ratio_rows")
    )
    s = register.where(F.col(STAMP_TS).isNotNull()).groupBy(F.col(STAMP_TS).alias("version")).agg(
        F.count("*").alias("register_rows")
    )
    both = r.join(s, "version", "full_outer")
    ratio_rows = F.coalesce(F.col("ratio_rows"), F.lit(0)).cast("bigint")
    register_rows = F.coalesce(F.col("register_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "version",
        ratio_rows.alias("ratio_rows"),
        register_rows.alias("register_rows"),
        ((ratio_rows > 0) & (register_rows > 0)).alias("both_present"),
        (ratio_rows > 0).alias("usable"),
    ).orderBy(F.col("version").desc())


def complete_versions(ratios: DataFrame, register: DataFrame) -> list[int]:
    """Versions present in both histories, newest first (one scalar per extraction run)."""
    r = ratios.where(F.col(STAMP_TS).isNotNull()).select(F.unix_micros(STAMP_TS).alias("v")).distinct()
    s = register.where(F.col(STAMP_TS).isNotNull()).select(F.unix_micros(STAMP_TS).alias("v")).distinct()
    return [row["v"] for row in r.join(s, "v", "left_semi").orderBy(F.col("v").desc()).collect()]
