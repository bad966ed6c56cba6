"""Landing source exports and loading landed batches into the history tables.

History layout: one Parquet dataset per source, partitioned by `batch_id`
(`yyyy-MM-dd_HH-mm-ss` of the extraction run). Loading a batch adds a snapshot
to that batch's partition, and only its newest snapshot counts, so a repeated or
restarted load leaves exactly one copy of the batch, and other batches are
never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.landing import landing_file_name
from ..functions.timeutil import parse_utc, utc_date, utc_format
from ..operators import landing
from ..schemas import BATCH_ID, STAMP_DATE, STAMP_TS
from .csv_records import read_csv
from .snapshots import add_snapshot
from .tables import SOURCE_SCHEMAS

UNSTAMPED_BATCH = "unstamped"
SOURCE_FILE = "source_file"

# CSV exports carry timestamps with microseconds and an offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_DATE_FORMAT = "yyyy-MM-dd"
TEXT_OPTIONS = {"mode": "PERMISSIVE", "timestampFormat": CSV_TIMESTAMP_FORMAT, "dateFormat": CSV_DATE_FORMAT}


class NoBatchError(RuntimeError):
    """No landed batch matches the request."""


# --- stamping -------------------------------------------------------------------------


def ensure_history_columns(df: DataFrame) -> DataFrame:
    """Add the two stamp columns, NULL, where a landed file lacks them."""
    missing = {}
    if STAMP_TS not in df.columns:
        missing[STAMP_TS] = F.lit(None).cast("timestamp")
    if STAMP_DATE not in df.columns:
        missing[STAMP_DATE] = F.lit(None).cast("date")
    return df.withColumns(missing) if missing else df


def stamp_batch(df: DataFrame, batch_ts: Column) -> DataFrame:
    """Unstamped rows get the batch time and its (UTC) date; stamped rows keep both values."""
    df = ensure_history_columns(df)
    unstamped = F.col(STAMP_TS).isNull()
    return df.withColumns(
        {
            STAMP_TS: F.coalesce(F.col(STAMP_TS), batch_ts),
            STAMP_DATE: F.when(unstamped, utc_date(batch_ts, df.sparkSession)).otherwise(F.col(STAMP_DATE)),
        }
    )


def batch_id_of_stamp(ts: Column, spark: SparkSession) -> Column:
    """The batch id (UTC `yyyy-MM-dd_HH-mm-ss`) of a stamp; `unstamped` for NULL."""
    return F.coalesce(utc_format(ts, "yyyy-MM-dd_HH-mm-ss", spark), F.lit(UNSTAMPED_BATCH))


# --- history tables ------------------------------------------------------------------------


def conform_to_source(df: DataFrame, source: str) -> DataFrame:
    """The source's declared columns in table order, cast to their types, absent ones NULL; then all others as they are."""
    fields = SOURCE_SCHEMAS[source].fields
    have = {c.lower() for c in df.columns}
    declared = {f.name.lower() for f in fields}
    return df.select(
        *[(F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields],
        *[F.col(f"`{c}`") for c in df.columns if c.lower() not in declared],
    )


def batch_folder(history_path: str, batch_id: str) -> str:
    """Where a batch's snapshots are."""
    return f"{history_path}/{BATCH_ID}={batch_id}"


def store_batch(df: DataFrame, history_path: str, batch_id: str) -> DataFrame:
    """Make `df` the batch's rows, in place of those stored before; the stored rows."""
    return add_snapshot(df.drop(BATCH_ID), batch_folder(history_path, batch_id))


def init_history(df: DataFrame, source: str, history_path: str) -> None:
    """Store an existing flat history in the batch-partitioned layout (a one-off migration).

    Rows are assigned to the batch of their stamp; unstamped rows to `unstamped`.
    """
    out = conform_to_source(df, source).withColumn(BATCH_ID, batch_id_of_stamp(F.col(STAMP_TS), df.sparkSession))
    out.hint("rebalance", BATCH_ID).write.partitionBy(BATCH_ID).parquet(history_path)


# --- batch loads -----------------------------------------------------------------------------


def choose_batch(listing: DataFrame, batch_id: str | None = None, day: str | None = None) -> str:
    """Explicit batch id first, then the newest batch of `day`, then the newest batch.

    Raises `NoBatchError` when nothing matches; a day without batches never
    falls back to another day.
    """
    files = landing.landed_files(listing)
    if batch_id is not None:
        found = landing.batch_files(files, batch_id).limit(1).count()
        if not found:
            raise NoBatchError(f"batch {batch_id} has no landed file")
        return batch_id
    chosen = landing.latest_batch_on(files, day) if day is not None else landing.latest_batch(files)
    row = chosen.first()
    if row is None:
        raise NoBatchError(f"no landed batch{' on ' + day if day else ''}")
    return row["batch_id"]


def batch_time_literal(batch_id: str) -> Column:
    """The UTC time a batch id names."""
    return parse_utc(F.lit(batch_id), "yyyy-MM-dd_HH-mm-ss", lenient=False)


def load_batch(
    listing: DataFrame,
    landed: dict[str, DataFrame],
    history_paths: dict[str, str],
    batch_id: str | None = None,
    day: str | None = None,
    only_sources: list[str] | None = None,
) -> DataFrame:
    """Load one landed batch into the per-source histories and report each of its files.

    `landed` maps a source to its landed rows, which carry `source_file`, the
    landed object's path. The batch's files are its parsed paths inside the
    month folder its id names. Each source's rows are stamped and stored in
    place of what the batch held before, so a reload leaves one copy.
    `only_sources` restricts which sources are written (a partial run); the
    report still lists every file, with the rows that were stored.
    """
    chosen = choose_batch(listing, batch_id, day)
    files = landing.batch_files(landing.landed_files(listing), chosen)
    batch_ts = batch_time_literal(chosen)
    known = [s for s in landed if s in history_paths]
    present = {r["source"] for r in files.select("source").distinct().collect()}
    counts = []
    for source in known:
        rows = landed[source].join(
            files.where(F.col("source") == source).select(F.col("path").alias(SOURCE_FILE)), SOURCE_FILE, "left_semi"
        )
        if source in present and (only_sources is None or source in only_sources):
            stored = store_batch(conform_to_source(stamp_batch(rows, batch_ts), source), history_paths[source], chosen)
            counts.append(stored.groupBy(SOURCE_FILE).agg(F.count("*").alias("rows_loaded")))
    report = files.join(
        _union_all(counts, files.sparkSession).withColumnRenamed(SOURCE_FILE, "path"), "path", "left"
    )
    ok = F.col("source").isin(*known)
    return report.select(
        "source",
        F.lit(chosen).alias("batch_id"),
        "path",
        F.when(ok, F.coalesce(F.col("rows_loaded"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        ok.alias("ok"),
    )


def _union_all(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], f"{SOURCE_FILE} string, rows_loaded bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- landing exports ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SourceSpec:
    """A configured source: where its export lives, in which format, and whether it is landed."""

    name: str
    uri: str
    fmt: str = "parquet"
    active: bool = True
    description: str = ""


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The export of a source. Text formats are read with the source's declared schema."""
    if spec.fmt == "parquet":
        return spark.read.parquet(spec.uri)
    return read_text_export(spark, spec.uri, SOURCE_SCHEMAS[spec.name], spec.fmt)


def read_text_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """A CSV or JSON-lines export with declared column types."""
    if fmt == "csv":
        return read_csv(spark, path, schema, TEXT_OPTIONS)
    if fmt == "json":
        return spark.read.schema(schema).options(**TEXT_OPTIONS).json(path)
    raise ValueError(f"unsupported source format {fmt!r}")


def land_sources(
    spark: SparkSession,
    specs: list[SourceSpec],
    landing_base: str,
    run_ts: datetime,
    root: str = "raw_data",
    only: str | None = None,
) -> DataFrame:
    """Land every active configured source, or only the named one if it is active, under one run time."""
    chosen = {s.name: s for s in specs if s.active and only in (None, s.name)}
    frames = {}
    failed = []
    for name, spec in chosen.items():
        try:
            frames[name] = read_source(spark, spec)
        except Exception:
            failed.append(name)
    report = land_snapshot(spark, frames, landing_base, run_ts, root)
    if not failed:
        return report
    texts = run_time_texts(run_ts)
    missing = spark.createDataFrame(
        [(n, landing_file_name(root, n, texts), 0, False) for n in failed],
        "source string, path string, rows_written bigint, ok boolean",
    )
    return report.unionByName(missing)


def run_time_texts(run_ts: datetime) -> tuple[str, str, str]:
    return run_ts.strftime("%Y-%m"), run_ts.strftime("%Y-%m-%d"), run_ts.strftime("%H-%M-%S")


def land_snapshot(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    landing_base: str,
    run_ts: datetime,
    root: str = "raw_data",
    only: str | None = None,
    active: dict[str, bool] | None = None,
) -> DataFrame:
    """Write each active source (or only the named one) as Parquet under one shared run time.

    Rows written are counted from the stored files (a column-less count, read
    from Parquet footers). A failing source is reported with ok false and does
    not stop the others; an unknown name gives an empty report.
    """
    texts = run_time_texts(run_ts)
    results = []
    for source, df in sources.items():
        if only is not None and source != only:
            continue
        if active is not None and not active.get(source, True):
            continue
        rel = landing_file_name(root, source, texts)
        target = f"{landing_base.rstrip('/')}/{rel}"
        try:
            df.write.mode("errorifexists").parquet(target)
            results.append((source, rel, spark.read.parquet(target).count(), True))
        except Exception:
            results.append((source, rel, 0, False))
    schema = "source string, path string, rows_written bigint, ok boolean"
    return spark.createDataFrame(results, schema)


def convert_to_parquet(spark: SparkSession, export_path: str, schema: T.StructType, out_path: str, fmt: str = "csv") -> DataFrame:
    """Read a CSV or JSON-lines export with a declared schema (no inference) and store it as Parquet.

    Fields that cannot be read as their type become NULL rather than failing
    the job. CSV values may hold line breaks; one file is read by many tasks all
    the same. Returns the stored rows read back.
    """
    read_text_export(spark, export_path, schema, fmt).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
