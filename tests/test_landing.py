"""Landing-area listing: name parsing, batch choice, console counts."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from finmart.operators import landing
from finmart.sources.landing import scan_folder

PATHS = [
    "raw_data/2025-12/",
    "raw_data/2025-12/ratios_inpi__2025-12-03_14-30-15.parquet",
    "raw_data/2025-12/stock_entreprises__2025-12-03_14-30-15.parquet",
    "raw_data/2025-12/ratios_inpi__2025-12-03_02-00-00.csv",
    "raw_data/2025-12/ratios_inpi__2025-12-04_02-00-00.txt",
    "raw_data/2025-12/ratios_inpi_2025-12-05_02-00-00.parquet",
    "raw_data/2025-12/ratios_inpi__2025-02-30_02-00-00.parquet",
    "raw_data/2025-12/ratios_inpi__2025-12-06_02:00:00.parquet",
    "raw_data/2025-12/ratios_inpi__2025-12-07_02-00-00.parquet.tmp",
    "raw_data/2025-12/ratios_inpi__2025-12-08_02-00-00.PARQUET",
    "raw_data/2025-11/ratios_inpi__2025-12-03_14-30-15.parquet",
    "raw_data/2025-12/a__b__2025-12-09_01-00-00.parquet",
    "raw_data/2025-12/_SUCCESS",
    "other/2025-12/test_source__2025-12-10_01-00-00.parquet",
    "2025-12/ratios_inpi__2025-12-11_01-00-00.parquet",
]


@pytest.fixture()
def listing(spark):
    t = dt.datetime(2025, 12, 3, 15, 0)
    rows = [(p, t, 0 if p.endswith("/") else 10) for p in PATHS]
    rows[1] = (PATHS[1], dt.datetime(2025, 12, 4, 14, 30, 16), 10)
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")


def test_parse_and_malformed_cover_every_non_folder_path_once(listing):
    parsed = {r["path"] for r in landing.parse_landing_paths(listing).collect()}
    bad = {r["path"] for r in landing.malformed_landing_paths(listing).collect()}
    assert parsed.isdisjoint(bad)
    assert parsed | bad == {p for p in PATHS if not p.endswith("/")}
    assert parsed == {
        PATHS[1], PATHS[2], PATHS[3], PATHS[10], PATHS[11], PATHS[13],
    }


def test_parsed_parts(listing):
    rows = {r["path"]: r for r in landing.parse_landing_paths(listing).collect()}
    r = rows[PATHS[10]]
    assert (r["source"], r["year"], r["month"], r["date"], r["time"], r["batch_id"]) == (
        "ratios_inpi", "2025", "11", "2025-12-03", "14-30-15", "2025-12-03_14-30-15"
    )
    assert r["batch_ts"] == dt.datetime(2025, 12, 3, 14, 30, 15)
    assert rows[PATHS[11]]["source"] == "a__b"


def test_latest_batch_on_day_never_falls_back(listing):
    files = landing.landed_files(listing)
    assert landing.latest_batch_on(files, "2025-12-03").first()["batch_id"] == "2025-12-03_14-30-15"
    assert landing.latest_batch_on(files, "2025-12-04").first() is None


def test_batch_files_stay_in_their_month_folder(listing):
    files = landing.batch_files(landing.landed_files(listing), "2025-12-03_14-30-15").collect()
    assert {r["path"] for r in files} == {PATHS[1], PATHS[2]}


def test_recent_batches_parse_loosely(listing):
    out = {r["batch_id"]: (r["date"], r["time"]) for r in landing.recent_batches(listing).collect()}
    assert out["2025-02-30_02-00-00"] == ("2025-02-30", "02:00:00")
    assert out["2025-12-06_02:00:00"] == ("2025-12-06", "02:00:00")
    assert "b__2025-12-09_01-00-00" not in out


def test_count_files_by_source(listing):
    r = landing.count_files_by_source(listing).first()
    assert (r["ratios_inpi"], r["stock_entreprises"], r["total"]) == (9, 1, 10)


def test_late_files_strictly_after_a_day(listing):
    late = landing.late_landed_files(listing).collect()
    assert [r["path"] for r in late] == [PATHS[1]]
    assert late[0]["delay_hours"] == pytest.approx(24 + 1 / 3600)


def test_folder_scan_folds_part_files_into_one_object(spark):
    base = tempfile.mkdtemp(prefix="finmart-scan-")
    key = "raw_data/2026-01/ratios_inpi__2026-01-10_08-00-00.parquet"
    spark.range(100).repartition(3).write.parquet(os.path.join(base, key))
    parts = [p for p in glob.glob(os.path.join(base, key, "part-*"))]
    rows = scan_folder(spark, base).collect()
    assert [r["path"] for r in rows] == [key]
    assert rows[0]["length"] == sum(os.path.getsize(p) for p in parts)
    assert landing.parse_landing_paths(scan_folder(spark, base)).count() == 1
