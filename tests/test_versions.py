"""Version listing and resolution."""

import datetime as dt
import tempfile

import pytest

from finmart.operators import versions
from finmart.plans import monitoring

from .rows import ratio_row, ratios_df

STAMPS = [dt.datetime(2025, 9, 1, 2, 0), dt.datetime(2025, 12, 1, 14, 30, 15), None]


@pytest.fixture()
def history(spark):
    return ratios_df(spark, [ratio_row(extraction_timestamp=s, extraction_date=s.date() if s else None) for s in STAMPS])


def micros(t):
    return versions.parse_version(t.isoformat())


@pytest.mark.parametrize(
    "requested,expected",
    [
        ("2025-09-01T02:00:00", STAMPS[0]),
        ("2025-09-01T02:00:00Z", STAMPS[0]),
        ("2025-09-01T04:00:00+02:00", STAMPS[0]),
        (None, STAMPS[1]),
        ("garbage", STAMPS[1]),
        ("2024-01-01T00:00:00", STAMPS[1]),
    ],
)
def test_resolve_version(history, requested, expected):
    assert versions.resolve_version(history, requested) == micros(expected)
    row = versions.resolved_version_frame(history, requested).first()
    assert row["version"] == expected


def test_strict_resolution_rejects_unknown(history):
    with pytest.raises(ValueError):
        versions.resolve_version(history, "2024-01-01T00:00:00", strict=True)


def test_no_versions(spark):
    empty = ratios_df(spark, [ratio_row(extraction_timestamp=None, extraction_date=None)])
    assert versions.resolve_version(empty) is None
    assert versions.resolved_version_frame(empty).count() == 0


def test_version_history(history):
    rows = versions.version_history(history, 10).collect()
    assert [(r["rank"], r["timestamp_text"], r["status"], r["total_versions"]) for r in rows] == [
        (1, "2025-12-01 14:30:15", "Plus récent", 2),
        (2, "2025-09-01 02:00:00", "Disponible", 2),
    ]
    assert rows[0]["time_text"] == "14:30:15" and rows[0]["date_text"] == "2025-12-01"


def test_row_counts_report_zero_for_unreadable_tables(spark):
    out = {r["table_name"]: r["row_count"] for r in monitoring.table_row_counts_job(spark, tempfile.mkdtemp()).collect()}
    assert out == {"ratios_inpi_raw": 0, "stock_entreprises_raw": 0, "v_kpi_mart": 0}
