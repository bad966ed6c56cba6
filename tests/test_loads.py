"""Batch loads into the batch-partitioned histories: stamping, reloads and restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.operators import landing
from finmart.operators.cleaning import retain_history
from finmart.plans import pipeline
from finmart.schemas import RATIO_COLUMNS, RATIO_SCHEMA, STAMP_TS
from finmart.sources import ingest
from finmart.sources.landing import scan_folder
from finmart.sources.tables import RATIOS_SOURCE, REGISTER_SOURCE, landing_files, ratios_raw


@pytest.fixture()
def setup(spark, sf01):
    overlays = pipeline.overlay_paths(tempfile.mkdtemp(prefix="finmart-load-"))
    return overlays, landing_files(spark, sf01), pipeline.landed_sources(spark, sf01)


def stamp_counts(df):
    return Counter({r[STAMP_TS]: r["n"] for r in df.groupBy(STAMP_TS).agg(F.count("*").alias("n")).collect()})


def test_load_latest_adds_stamped_rows_once_even_when_repeated(spark, sf01, setup):
    overlays, listing, landed = setup
    table = lambda: pipeline.history_table(spark, sf01, overlays, RATIOS_SOURCE)
    before = table().count()
    report = ingest.load_batch(listing, landed, overlays).collect()
    batch = report[0]["batch_id"]
    files = {r["path"]: r for r in report}
    expected = landed[RATIOS_SOURCE].where(F.col("source_file").isin(list(files))).count()
    assert table().count() == before + expected
    assert all(r["ok"] for r in report if r["source"] in (RATIOS_SOURCE, REGISTER_SOURCE))
    ingest.load_batch(listing, landed, overlays)
    after = table()
    assert after.count() == before + expected
    loaded = after.where(F.col("batch_id") == batch)
    assert loaded.where(F.col(STAMP_TS).isNull()).count() == 0


def test_reloading_a_batch_of_the_given_history_replaces_it(spark, sf01, setup):
    overlays, listing, landed = setup
    base = pipeline.history_table(spark, sf01, overlays, RATIOS_SOURCE)
    old = base.where(F.col("batch_id") == "2025-12-22_14-01-40").count()
    ingest.load_batch(listing, landed, overlays, batch_id="2025-12-22_14-01-40")
    new_rows = landed[RATIOS_SOURCE].where(F.col("source_file").contains("2025-12-22_14-01-40")).count()
    after = pipeline.history_table(spark, sf01, overlays, RATIOS_SOURCE)
    assert after.count() == base.count() - old + new_rows


def test_restart_after_partial_load_equals_one_run(spark, sf01, setup):
    overlays, listing, landed = setup
    ingest.load_batch(listing, landed, overlays, only_sources=[RATIOS_SOURCE])
    ingest.load_batch(listing, landed, overlays)
    restarted = {k: stamp_counts(pipeline.history_table(spark, sf01, overlays, k)) for k in overlays}
    clean = pipeline.overlay_paths(tempfile.mkdtemp(prefix="finmart-load-"))
    ingest.load_batch(listing, landed, clean)
    once = {k: stamp_counts(pipeline.history_table(spark, sf01, clean, k)) for k in clean}
    assert restarted == once


def test_named_batch_wins_and_missing_batch_fails(spark, setup):
    paths, listing, landed = setup
    with pytest.raises(ingest.NoBatchError):
        ingest.load_batch(listing, landed, paths, batch_id="1999-01-01_00-00-00")
    with pytest.raises(ingest.NoBatchError):
        ingest.load_batch(listing, landed, paths, day="1999-01-01")
    report = ingest.load_batch(listing, landed, paths, batch_id="2025-12-22_14-01-40", day="1999-01-01").collect()
    assert {r["batch_id"] for r in report} == {"2025-12-22_14-01-40"}


def test_stamping_keeps_stamped_rows(spark):
    t = dt.datetime(2025, 1, 1, 0, 0)
    df = spark.createDataFrame(
        [(1, t, t.date()), (2, None, dt.date(2020, 1, 1)), (3, None, None)],
        "k int, extraction_timestamp timestamp, extraction_date date",
    )
    out = {r["k"]: r for r in ingest.stamp_batch(df, ingest.batch_time_literal("2025-12-01_14-30-15")).collect()}
    assert out[1]["extraction_timestamp"] == t and out[1]["extraction_date"] == t.date()
    assert out[2]["extraction_timestamp"] == dt.datetime(2025, 12, 1, 14, 30, 15)
    assert out[2]["extraction_date"] == dt.date(2025, 12, 1)


def test_stamp_history_is_idempotent_and_keeps_every_row(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="finmart-stamp-"), "ratios")
    raw = ratios_raw(spark, sf01)
    stamp = lambda: pipeline.stamp_unstamped_history(spark, raw, path, "2025-12-01 14:30:15", RATIOS_SOURCE)
    once = stamp().select(*RATIO_COLUMNS)
    first = Counter(tuple(r) for r in once.collect())
    twice = stamp().select(*RATIO_COLUMNS)
    assert Counter(tuple(r) for r in twice.collect()) == first
    assert sum(first.values()) == raw.count()
    assert once.where(F.col(STAMP_TS).isNull()).count() == 0


def test_land_snapshot_round_trip(spark, sf01):
    base = tempfile.mkdtemp(prefix="finmart-landing-")
    sources = {s: df.drop("source_file") for s, df in pipeline.landed_sources(spark, sf01).items()}
    report = {r["source"]: r for r in ingest.land_snapshot(spark, sources, base, dt.datetime(2026, 1, 10, 8, 0)).collect()}
    assert report[RATIOS_SOURCE]["path"] == "raw_data/2026-01/ratios_inpi__2026-01-10_08-00-00.parquet"
    for source, df in sources.items():
        back = spark.read.parquet(os.path.join(base, report[source]["path"]))
        assert report[source]["rows_written"] == df.count()
        assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
    only = ingest.land_snapshot(spark, sources, base, dt.datetime(2026, 1, 11, 8, 0), only="unknown")
    assert only.count() == 0


def test_real_landing_folder_round_trip(spark, sf01):
    work = tempfile.mkdtemp(prefix="finmart-refresh-")
    base = f"{work}/landing"
    paths = pipeline.overlay_paths(work)
    histories = {src: (lambda s=src: pipeline.history_table(spark, sf01, paths, s)) for src in paths}
    sources = {s: df.drop("source_file") for s, df in pipeline.landed_sources(spark, sf01).items()}
    ingest.land_snapshot(spark, sources, base, dt.datetime(2026, 1, 10, 8, 0)).collect()
    listing = scan_folder(spark, base)
    parsed = {r["path"]: r for r in landing.parse_landing_paths(listing).collect()}
    assert set(parsed) == {
        "raw_data/2026-01/ratios_inpi__2026-01-10_08-00-00.parquet",
        "raw_data/2026-01/stock_entreprises__2026-01-10_08-00-00.parquet",
    }
    before = histories[RATIOS_SOURCE]().count()
    report = pipeline.load_from_landing(spark, base, paths).collect()
    rows = {r["source"]: r["rows_loaded"] for r in report}
    assert rows[RATIOS_SOURCE] == sources[RATIOS_SOURCE].count()
    assert histories[RATIOS_SOURCE]().count() == before + rows[RATIOS_SOURCE]
    mart = pipeline.refresh(spark, sources, base, paths, histories, dt.datetime(2026, 1, 10, 8, 0), skip_land=True)
    assert mart.count() > 0


def test_json_export_converts_with_the_declared_schema(spark, sf01):
    work = tempfile.mkdtemp(prefix="finmart-json-")
    src = pipeline.landed_sources(spark, sf01)[RATIOS_SOURCE].drop("source_file")
    src.write.option("timestampFormat", ingest.CSV_TIMESTAMP_FORMAT).json(f"{work}/export")
    out = ingest.convert_to_parquet(spark, f"{work}/export", RATIO_SCHEMA, f"{work}/out", fmt="json")
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in src.collect())


def test_migrating_a_flat_history_keeps_every_row_under_its_batch(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="finmart-migrate-"), "ratios")
    raw = ratios_raw(spark, sf01)
    ingest.init_history(raw, RATIOS_SOURCE, path)
    stored = spark.read.parquet(path)
    assert Counter(tuple(r) for r in stored.select(*RATIO_COLUMNS).collect()) == Counter(tuple(r) for r in raw.collect())
    unstamped = stored.where(F.col(STAMP_TS).isNull())
    assert {r["batch_id"] for r in unstamped.select("batch_id").distinct().collect()} <= {ingest.UNSTAMPED_BATCH}


def test_retained_history_keeps_all_or_newest(spark, sf01):
    raw = ratios_raw(spark, sf01)
    assert retain_history(raw, ["siren", "date_cloture_exercice"], keep_all=True).count() == raw.count()
    newest = retain_history(raw, ["siren", "date_cloture_exercice"])
    assert newest.count() == raw.select("siren", "date_cloture_exercice").distinct().count()


def test_configured_sources_are_landed_when_active(spark, sf01):
    base = tempfile.mkdtemp(prefix="finmart-sources-")
    csv_path = os.path.join(tempfile.mkdtemp(prefix="finmart-export-"), "register.csv")
    register = pipeline.landed_sources(spark, sf01)[REGISTER_SOURCE].drop("source_file")
    register.write.option("header", True).option("escape", '"').option(
        "timestampFormat", ingest.CSV_TIMESTAMP_FORMAT
    ).csv(csv_path)
    specs = [
        ingest.SourceSpec(RATIOS_SOURCE, f"{sf01}/ratios_inpi_landed.parquet"),
        ingest.SourceSpec(REGISTER_SOURCE, csv_path, fmt="csv"),
        ingest.SourceSpec("dormant_source", "/nowhere", active=False),
    ]
    report = {r["source"]: r for r in ingest.land_sources(spark, specs, base, dt.datetime(2026, 1, 10, 8, 0)).collect()}
    assert set(report) == {RATIOS_SOURCE, REGISTER_SOURCE}
    assert report[REGISTER_SOURCE]["rows_written"] == register.count() and report[REGISTER_SOURCE]["ok"]
    broken = [ingest.SourceSpec(RATIOS_SOURCE, "/nowhere/at/all.parquet")]
    failed = ingest.land_sources(spark, broken, base, dt.datetime(2026, 1, 11, 8, 0)).collect()
    assert [(r["source"], r["ok"]) for r in failed] == [(RATIOS_SOURCE, False)]
    assert ingest.land_sources(spark, specs, base, dt.datetime(2026, 1, 12, 8, 0), only="unknown").count() == 0
