"""Jobs that run again on one store: loads replace, streams resume, stored tables follow the loads."""

import pytest
from pyspark.sql import functions as F

from finmart.plans import pipeline
from finmart.schemas import BATCH_ID
from finmart.session import new_work_dir
from finmart.sources import ingest
from finmart.sources.snapshots import newest_snapshot
from finmart.sources.tables import RATIOS_SOURCE, landing_files


@pytest.fixture
def store(spark):
    return new_work_dir(spark, "test-store")


def rows(df):
    return sorted(df.collect(), key=str)


def ratios(spark, data_dir, store):
    return pipeline.history_table(spark, data_dir, pipeline.overlay_paths(store), RATIOS_SOURCE)


def test_a_later_job_sees_the_loaded_batch_once(spark, sf001, store):
    before = ratios(spark, sf001, store).count()
    first = rows(pipeline.load_latest_batch_job(spark, sf001, store))
    assert rows(pipeline.load_latest_batch_job(spark, sf001, store)) == first
    loaded = sum(r["rows_loaded"] for r in first if r["source"] == RATIOS_SOURCE)
    assert loaded and ratios(spark, sf001, store).count() == before + loaded


def test_stored_tables_follow_the_loads(spark, sf001, store):
    before = {r["table_name"]: r["row_count"] for r in pipeline.materialize_clean_tables_job(spark, sf001, store).collect()}
    pipeline.load_latest_batch_job(spark, sf001, store)
    pipeline.materialize_clean_tables_job(spark, sf001, store)
    newest = spark.read.parquet(newest_snapshot(spark, f"{store}/ratios_inpi_clean"))
    batches = {r[0] for r in newest.select("extraction_timestamp").distinct().collect()}
    latest = ratios(spark, sf001, store).agg(F.max("extraction_timestamp")).first()[0]
    assert before["ratios_inpi_clean"] and batches == {latest}


def test_an_empty_reload_empties_the_batch(spark, sf001, store):
    listing, landed, paths = landing_files(spark, sf001), pipeline.landed_sources(spark, sf001), pipeline.overlay_paths(store)
    batch = ingest.load_batch(listing, landed, paths).first()[BATCH_ID]
    of_batch = lambda: ratios(spark, sf001, store).where(F.col(BATCH_ID) == batch).count()
    assert of_batch()
    report = ingest.load_batch(listing, {s: df.limit(0) for s, df in landed.items()}, paths)
    assert of_batch() == 0 and {r["rows_loaded"] for r in report.collect()} == {0}


def test_loads_keep_undeclared_columns_and_report_only_what_they_store(spark, sf001, store):
    landed = {s: df.withColumn("added_later", F.lit(7)) for s, df in pipeline.landed_sources(spark, sf001).items()}
    report = ingest.load_batch(landing_files(spark, sf001), landed, pipeline.overlay_paths(store), only_sources=[RATIOS_SOURCE]).collect()
    assert {r["source"] for r in report if r["rows_loaded"]} == {RATIOS_SOURCE}
    kept = ratios(spark, sf001, store).where("added_later = '7'").count()
    assert kept == sum(r["rows_loaded"] for r in report)


def test_merging_again_and_merging_a_new_batch(spark, sf001, store):
    first = rows(pipeline.upsert_current_filings_job(spark, sf001, store))
    assert rows(pipeline.upsert_current_filings_job(spark, sf001, store)) == first
    pipeline.load_latest_batch_job(spark, sf001, store)
    merged = pipeline.upsert_current_filings_job(spark, sf001, store)
    at_once = pipeline.merge_versions(pipeline.histories(spark, sf001, store)[0], pipeline.clean_ratios, pipeline.FILING_KEY, f"{store}/at-once")
    assert rows(merged.select("siren", "date_cloture_exercice", "extraction_timestamp")) == rows(at_once.select("siren", "date_cloture_exercice", "extraction_timestamp"))


@pytest.mark.parametrize(("i", "clean", "keys"), [(0, pipeline.clean_ratios, pipeline.FILING_KEY), (1, pipeline.clean_companies, [pipeline.SIREN])])
def test_an_older_batch_that_comes_late_is_merged(spark, sf001, store, i, clean, keys):
    whole = pipeline.histories(spark, sf001, None)[i]
    late = clean(whole).first()["siren"]
    newest = whole.agg(F.max("extraction_timestamp")).first()[0]
    older = whole.where(F.col("siren") == late).withColumn("extraction_timestamp", F.lit(newest) - F.expr("interval 90 days"))
    others = whole.where(F.col("siren") != late)
    assert late not in {r["siren"] for r in pipeline.merge_versions(others, clean, keys, store).collect()}
    merged = pipeline.merge_versions(others.unionByName(older), clean, keys, store)
    assert rows(merged) == rows(clean(others.unionByName(older)))
