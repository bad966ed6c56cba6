"""Jobs on inputs that the usual tables don't hold: no batch, no usable rows, broken files, NaN."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from finmart.functions.classify import compare
from finmart.plans import context, monitoring, pipeline
from finmart.session import new_work_dir
from finmart.sources import ingest

TABLES = ("ratios_inpi_raw", "stock_entreprises_raw", "ratios_inpi_landed", "stock_entreprises_landed", "landing_files")


@pytest.fixture
def changed(spark, sf01, tmp_path):
    """A data folder like sf0.01 but for the given tables."""

    def build(**tables):
        for name in TABLES:
            target = f"{tmp_path}/{name}.parquet"
            if name in tables:
                tables[name].coalesce(1).write.parquet(target)
            else:
                os.symlink(f"{sf01}/{name}.parquet", target)
        return str(tmp_path)

    return build


def table(spark, sf01, name):
    return spark.read.parquet(f"{sf01}/{name}.parquet")


@pytest.mark.parametrize(
    "job", [monitoring.latest_batch_job, monitoring.latest_batch_on_date_job, pipeline.load_latest_batch_job, pipeline.load_named_batch_job]
)
def test_jobs_fail_when_nothing_has_landed(spark, sf01, changed, job):
    folder = changed(landing_files=table(spark, sf01, "landing_files").limit(0))
    with pytest.raises(ingest.NoBatchError):
        job(spark, folder)


def test_a_day_without_batches_is_never_replaced(spark, sf01, changed):
    with pytest.raises(ingest.NoBatchError):
        pipeline.load_batch_on_date_job(spark, sf01, day="1999-01-01")
    unnamed = table(spark, sf01, "ratios_inpi_landed").withColumn("source_file", F.lit("raw_data/odd.parquet"))
    with pytest.raises(ingest.NoBatchError):
        pipeline.load_batch_on_date_job(spark, changed(ratios_inpi_landed=unnamed))


def test_a_smaller_mart_replaces_a_larger_one(spark, sf01):
    mart, path = context.current_mart(spark, sf01), f"{new_work_dir(spark, 'test')}/mart"
    pipeline.materialize_mart(mart, path)
    year = mart.agg(F.max(F.year("date_cloture_exercice"))).first()[0]
    smaller = mart.where(F.year("date_cloture_exercice") == year)
    report = pipeline.materialize_mart(smaller, path).collect()
    assert [(r["closing_year"], r["row_count"]) for r in report] == [(year, smaller.count())]


def test_a_corrupt_table_counts_zero(spark, sf01, tmp_path):
    for name in TABLES:
        if name != "stock_entreprises_raw":
            os.symlink(f"{sf01}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    (tmp_path / "stock_entreprises_raw.parquet").write_bytes(b"PAR1 made up for this test, not a table PAR1")
    counts = {r["table_name"]: r["row_count"] for r in monitoring.table_row_counts_job(spark, str(tmp_path)).collect()}
    assert counts["stock_entreprises_raw"] == counts["v_kpi_mart"] == 0 < counts["ratios_inpi_raw"]


def test_nan_satisfies_no_threshold(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert df.select(*[compare("x", op, 1.0).alias(op) for op in ("<", "<=", ">", ">=")]).first() == (False,) * 4


def test_an_inactive_source_is_not_landed_even_by_name(spark, tmp_path):
    specs = [ingest.SourceSpec("dormant", "/nowhere", active=False)]
    assert ingest.land_sources(spark, specs, str(tmp_path), datetime(2026, 1, 10, 8), only="dormant").count() == 0
