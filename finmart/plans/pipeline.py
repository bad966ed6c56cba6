"""Jobs that write: landing exports, batch loads, repairs, views, stored tables and merges.

Every job reads the given tables and returns a report or the stored result read
back. What it stores goes to the folder `store`, where later runs find it: loads
add to the histories kept there, and stored tables are built from them. Without
`store`, a job works in a fresh folder under the session's shared folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import parse_utc
from ..operators import history, landing, quality, versions
from ..operators.cleaning import clean_companies, clean_ratios, storage_free
from ..operators.mart import kpi_mart
from ..schemas import BATCH_ID, CLOSING_DATE, FILING_KEY, MART_COLUMNS, RATIO_COLUMNS, RATIO_SCHEMA, SIREN, STAMP_TS
from ..sources.tables import SOURCE_SCHEMAS
from ..session import new_work_dir, shared_dir
from ..sources import ingest
from ..sources.history import layered_history, loaded_batches
from ..sources.landing import read_landed_files, scan_folder
from ..sources.snapshots import add_snapshot, newest_snapshot
from ..sources.store import commit, current_state, read_parts, write_part
from ..sources.tables import (
    HISTORY_TABLES,
    RATIOS_LANDED,
    RATIOS_SOURCE,
    REGISTER_LANDED,
    REGISTER_SOURCE,
    conform,
    landing_files,
    ratios_raw,
    read_table,
    register_raw,
)
from . import context

VIEW_NAMES = ("v_ratios_cleaned", "v_stock_cleaned", "v_kpi_mart")

# --- loads ---------------------------------------------------------------------------------


def overlay_paths(work: str) -> dict[str, str]:
    """Where each source's loaded batches go, over the given read-only history."""
    return {RATIOS_SOURCE: f"{work}/ratios_inpi_raw", REGISTER_SOURCE: f"{work}/stock_entreprises_raw"}


def history_table(spark: SparkSession, data_dir: str, overlays: dict[str, str], source: str, store: str | None = None) -> DataFrame:
    """A source's history: the given table, or what the store has made of it, with the loaded batches laid over it."""
    table = HISTORY_TABLES[source]
    state = current_state(spark, store) if store else {}
    base = conform(read_parts(spark, state[table]), SOURCE_SCHEMAS[source]) if table in state else read_table(spark, data_dir, table)
    return layered_history(spark, base, overlays[source], source, state.get(merged_batches(table), ()))


def merged_batches(table: str) -> str:
    """Where a state lists the loaded batches that a replaced history has taken in."""
    return f"{table}, merged batches"


def replace_histories(spark: SparkSession, store: str, histories: dict[str, DataFrame]) -> None:
    """Put new rows in the place of the sources' histories, all in one step. Queries that are reading the old ones go on."""
    changes = {}
    for source, rows in histories.items():
        table = HISTORY_TABLES[source]
        changes[merged_batches(table)] = list(loaded_batches(spark, overlay_paths(store)[source]).values())
        changes[table] = [write_part(rows, store, table)]
    commit(spark, store, changes)


def histories(spark: SparkSession, data_dir: str, store: str | None) -> tuple[DataFrame, DataFrame]:
    """The ratio and register histories, with what was loaded into the store, if there is one."""
    if store is None:
        return ratios_raw(spark, data_dir), register_raw(spark, data_dir)
    overlays = overlay_paths(store)
    return tuple(storage_free(history_table(spark, data_dir, overlays, s, store)) for s in (RATIOS_SOURCE, REGISTER_SOURCE))


def landed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The landed rows of each source, with the landed object each came from."""
    return {
        RATIOS_SOURCE: read_table(spark, data_dir, RATIOS_LANDED),
        REGISTER_SOURCE: read_table(spark, data_dir, REGISTER_LANDED),
    }


def load_into_history(
    spark: SparkSession, data_dir: str, store: str | None, batch_id: str | None = None, day: str | None = None
) -> DataFrame:
    """Load a landed batch of the data folder over its histories; the report per file."""
    overlays = overlay_paths(store or new_work_dir(spark, "load"))
    return ingest.load_batch(landing_files(spark, data_dir), landed_sources(spark, data_dir), overlays, batch_id, day)


def load_latest_batch_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the newest landed batch into the histories; one report row per file."""
    return load_into_history(spark, data_dir, store)


def earliest_landed_day(spark: SparkSession, data_dir: str) -> str | None:
    """The earliest yyyy-MM-dd found in a landed ratio file name."""
    day = F.regexp_extract("source_file", r"__([0-9]{4}-[0-9]{2}-[0-9]{2})_", 1)
    row = read_table(spark, data_dir, RATIOS_LANDED).select(F.min(F.when(day != "", day)).alias("d")).first()
    return row["d"]


def load_batch_on_date_job(spark: SparkSession, data_dir: str, day: str | None = None, store: str | None = None) -> DataFrame:
    """Load the newest batch of a day: the given one, else the earliest day named by a landed ratio file."""
    day = day or earliest_landed_day(spark, data_dir)
    if day is None:
        raise ingest.NoBatchError("no landed ratio file names a day")
    return load_into_history(spark, data_dir, store, day=day)


def nth_newest_batch(spark: SparkSession, data_dir: str, n: int) -> str | None:
    """The n-th newest parsed batch id of the landing listing (a bounded collect)."""
    rows = (
        landing.landed_files(landing_files(spark, data_dir))
        .select("batch_id")
        .distinct()
        .orderBy(F.col("batch_id").desc())
        .limit(n)
        .collect()
    )
    return rows[n - 1]["batch_id"] if len(rows) >= n else None


def load_named_batch_job(
    spark: SparkSession, data_dir: str, batch_id: str | None = None, store: str | None = None
) -> DataFrame:
    """Load a landed batch by its explicit id: the given one, else the third-newest."""
    batch_id = batch_id or nth_newest_batch(spark, data_dir, 3)
    if batch_id is None:
        raise ingest.NoBatchError("fewer than three batches have landed")
    return load_into_history(spark, data_dir, store, batch_id=batch_id)


def stamp_groups(spark: SparkSession, data_dir: str, overlays: dict[str, str]) -> DataFrame:
    """Rows per (history table, stamp), NULL stamp included."""
    parts = [
        history_table(spark, data_dir, overlays, src)
        .groupBy(STAMP_TS)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), STAMP_TS, "row_count")
        for src, name in ((RATIOS_SOURCE, "ratios_inpi_raw"), (REGISTER_SOURCE, "stock_entreprises_raw"))
    ]
    return parts[0].unionByName(parts[1])


def rerun_load_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest batch, stop after the ratio file, rerun; count rows per table and stamp."""
    overlays = overlay_paths(new_work_dir(spark, "rerun"))
    listing, landed = landing_files(spark, data_dir), landed_sources(spark, data_dir)
    ingest.load_batch(listing, landed, overlays, only_sources=[RATIOS_SOURCE])
    ingest.load_batch(listing, landed, overlays)
    return stamp_groups(spark, data_dir, overlays)


def stamp_unstamped_history(spark: SparkSession, base: DataFrame, overlay_path: str, stamp_time: str, source: str) -> DataFrame:
    """Stamp rows loaded without a batch stamp (`stamp_time` is UTC), rewriting only the batches that hold them.

    Those batches are few, one per extraction run at most. Their rows are
    checkpointed once and stored batch by batch. Running it again changes nothing.
    """
    shared_dir(spark)
    table = layered_history(spark, base, overlay_path, source)
    touched = [r[BATCH_ID] for r in table.where(F.col(STAMP_TS).isNull()).select(BATCH_ID).distinct().collect()]
    if touched:
        stamp = parse_utc(F.lit(stamp_time), "yyyy-MM-dd HH:mm:ss", lenient=False)
        stamped = ingest.stamp_batch(table.where(F.col(BATCH_ID).isin(touched)), stamp).checkpoint()
        for batch_id in touched:
            ingest.store_batch(stamped.where(F.col(BATCH_ID) == batch_id), overlay_path, batch_id)
    return layered_history(spark, base, overlay_path, source)


def stamp_unstamped_history_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The ratio history after stamping its unstamped rows with 2025-12-01 14:30:15."""
    overlay = overlay_paths(store or new_work_dir(spark, "stamp"))[RATIOS_SOURCE]
    table = stamp_unstamped_history(spark, ratios_raw(spark, data_dir), overlay, "2025-12-01 14:30:15", RATIOS_SOURCE)
    return table.select(*RATIO_COLUMNS)


def land_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both sources' exports under the run time 2026-01-10 08:00:00."""
    base = new_work_dir(spark, "landing")
    sources = {src: df.drop(ingest.SOURCE_FILE) for src, df in landed_sources(spark, data_dir).items()}
    return ingest.land_snapshot(spark, sources, base, datetime(2026, 1, 10, 8, 0, 0))


def load_from_landing(
    spark: SparkSession, landing_base: str, history_paths: dict[str, str], batch_id: str | None = None
) -> DataFrame:
    """Scan a landing folder, read the chosen batch's landed objects and load them.

    The batch's files are few (one or two per source), so their keys are
    collected to name the files to read; their rows stay on the executors.
    """
    listing = scan_folder(spark, landing_base)
    chosen = ingest.choose_batch(listing, batch_id)
    files = landing.batch_files(landing.landed_files(listing), chosen)
    by_source: dict[str, list[str]] = {}
    for r in files.collect():
        by_source.setdefault(r["source"], []).append(r["path"])
    landed = {
        src: read_landed_files(spark, landing_base, paths, src)
        for src, paths in by_source.items()
        if src in SOURCE_SCHEMAS
    }
    return ingest.load_batch(listing, landed, history_paths, batch_id=chosen)


def refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    landing_base: str,
    history_paths: dict[str, str],
    histories: dict,
    run_ts: datetime,
    only: str | None = None,
    requested_version: str | None = None,
    skip_land: bool = False,
    skip_load: bool = False,
) -> DataFrame:
    """The whole pipeline: land each source under one run time, load that batch, rebuild the mart.

    The run's batch id is handed from landing to loading (with landing
    skipped, the newest landed batch is loaded). Stops with an error when a
    source fails to land or a file fails to load; returns the mart at the
    requested version, else the newest. `history_paths` are where loads write;
    `histories` maps each source to a function reading its whole history.
    """
    batch_id = None
    if not skip_land:
        landed = ingest.land_snapshot(spark, sources, landing_base, run_ts, only=only).collect()
        if not landed or not all(r["ok"] for r in landed):
            raise RuntimeError(f"landing failed: {[r['source'] for r in landed if not r['ok']]}")
        month, day, clock = ingest.run_time_texts(run_ts)
        batch_id = f"{day}_{clock}"
    if not skip_load:
        report = load_from_landing(spark, landing_base, history_paths, batch_id)
        failed = report.where(~F.col("ok")).count()
        if failed:
            raise RuntimeError(f"{failed} landed file(s) of the batch did not load")
    ratios = storage_free(histories[RATIOS_SOURCE]())
    register = storage_free(histories[REGISTER_SOURCE]())
    return kpi_mart(ratios, register, versions.resolve_version(ratios, requested_version))


def refresh_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the landed exports under the run time 2026-01-10 08:00:00, load that batch and rebuild the mart."""
    work = new_work_dir(spark, "refresh")
    overlays = overlay_paths(work)
    histories = {src: (lambda s=src: history_table(spark, data_dir, overlays, s)) for src in overlays}
    sources = {src: df.drop(ingest.SOURCE_FILE) for src, df in landed_sources(spark, data_dir).items()}
    return refresh(spark, sources, f"{work}/landing", overlays, histories, datetime(2026, 1, 10, 8, 0, 0))


# --- views and stored tables -------------------------------------------------------------------


def publish_view(name: str, rows: DataFrame, folder: str) -> None:
    """Store rows and create or replace the catalog view that shows them.

    The view names the stored files itself, so every session that shares the catalog
    can read it, also later ones. It moves from the old rows to the new in one step.
    """
    spark = rows.sparkSession
    add_snapshot(rows, folder)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{newest_snapshot(spark, folder)}`")


def publish_views(spark: SparkSession, ratios: DataFrame, register: DataFrame, folder: str, requested: str | None = None) -> DataFrame:
    """Create or replace the three catalog views pinned to one resolved version; report each.

    Every view is attempted even if another fails. Without any version nothing is created.
    """
    v = versions.resolve_version(ratios, requested)
    results = []
    builders = {
        "v_ratios_cleaned": lambda: clean_ratios(ratios, v),
        "v_stock_cleaned": lambda: clean_companies(register, v),
        "v_kpi_mart": lambda: kpi_mart(ratios, register, v),
    }
    for name in VIEW_NAMES:
        ok = False
        if v is not None:
            try:
                publish_view(name, builders[name](), f"{folder}/{name}")
                ok = True
            except Exception:
                ok = False
        results.append((name, v, ok))
    report = spark.createDataFrame(results, "view_name string, version_us bigint, ok boolean")
    return report.select("view_name", F.timestamp_micros("version_us").alias("version"), "ok")


def publish_views_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Create or replace the clean-ratios, clean-companies and mart views on the newest version; one row per view."""
    return publish_views(spark, *histories(spark, data_dir, store), store or new_work_dir(spark, "views"))


def materialize_clean_tables_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the current clean ratios and clean companies; report rows stored per table."""
    work = store or new_work_dir(spark, "clean")
    ratios, register = histories(spark, data_dir, store)
    version = versions.resolve_version(ratios)
    tables = {"ratios_inpi_clean": clean_ratios(ratios, version), "stock_entreprises_clean": clean_companies(register, version)}
    parts = [
        add_snapshot(df, f"{work}/{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return parts[0].unionByName(parts[1])


def materialize_mart(mart: DataFrame, path: str) -> DataFrame:
    """Store the mart partitioned by closing year, in place of the one before; report rows stored per year.

    Rows are rebalanced by year before the write: each year gets as many
    tasks as its size asks for, and no task writes into every year folder.
    """
    out = mart.withColumn("closing_year", F.year(CLOSING_DATE).cast("int")).hint("rebalance", "closing_year")
    return add_snapshot(out, path, "closing_year").groupBy("closing_year").agg(F.count("*").alias("row_count"))


def materialize_kpi_mart_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the current mart partitioned by closing year; rows stored per year."""
    work = store or new_work_dir(spark, "mart")
    ratios, register = histories(spark, data_dir, store)
    return materialize_mart(kpi_mart(ratios, register, versions.resolve_version(ratios)), f"{work}/kpi_mart_current")


def keep_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep-list projection: repeats removed, absent names skipped."""
    return df.select(*[n for n in dict.fromkeys(names) if n in df.columns])


def keep_columns_export_job(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """The current KPI mart restricted to a keep-list of columns, by default all that the mart declares."""
    return keep_columns(context.current_mart(spark, data_dir), names or MART_COLUMNS)


# --- quarantines --------------------------------------------------------------------------------


def incomplete_ratio_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratio rows cleaning drops to a quarantine table and return it."""
    path = f"{new_work_dir(spark, 'quarantine')}/ratios_inpi_quarantine"
    return add_snapshot(quality.incomplete_ratio_rows(ratios_raw(spark, data_dir)), path)


def incomplete_company_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register rows cleaning drops to a quarantine table and return it."""
    path = f"{new_work_dir(spark, 'quarantine')}/stock_entreprises_quarantine"
    return add_snapshot(quality.incomplete_company_rows(register_raw(spark, data_dir)), path)


# --- merges --------------------------------------------------------------------------------------


def merge_versions(history_df: DataFrame, clean, keys: list[str], store_path: str) -> DataFrame:
    """Merge the clean records of the history's versions into the stored table, in one pass; the new table.

    Every version is merged each time, whatever its stamp: older batches may be
    loaded late, and stored ones loaded again. The newest stamp of a key wins.
    """
    path = newest_snapshot(history_df.sparkSession, store_path)
    stored = history_df.sparkSession.read.parquet(path) if path else None
    return add_snapshot(history.merge_latest(stored, clean(history_df, None), keys), store_path)


def upsert_current_companies_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the clean records of all register versions into a current-companies table."""
    path = f"{store or new_work_dir(spark, 'upsert')}/current_companies"
    return merge_versions(histories(spark, data_dir, store)[1], clean_companies, [SIREN], path)


def upsert_current_filings_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the complete filings of all ratio versions into a current-filings table."""
    path = f"{store or new_work_dir(spark, 'upsert')}/current_filings"
    return merge_versions(storage_free(histories(spark, data_dir, store)[0]), clean_ratios, FILING_KEY, path)


def company_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity spans of each company's labelled attributes across register versions."""
    return history.company_spans(register_raw(spark, data_dir))


def convert_landing_to_parquet(spark: SparkSession, csv_path: str) -> DataFrame:
    """Land a ratio CSV export as typed Parquet with the declared ratio schema."""
    out = f"{new_work_dir(spark, 'convert')}/ratios_inpi.parquet"
    return ingest.convert_to_parquet(spark, csv_path, RATIO_SCHEMA, out)
