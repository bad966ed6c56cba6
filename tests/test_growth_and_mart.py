"""Previous filing and growth on a worked company timeline, and the mart's filters and join."""

import datetime as dt

from finmart.operators.cleaning import clean_companies, clean_ratios
from finmart.operators.mart import kpi_mart
from finmart.operators.versions import resolve_version
from finmart.plans import pipeline
from finmart.schemas import MART_COLUMNS
from finmart.session import new_work_dir

from .rows import register_row, register_df, ratio_row, ratios_df


def d(y, m=12, day=31):
    return dt.date(y, m, day)


TIMELINE = [
    ("A", d(1999), 100, -100),
    ("A", d(2000), 150, -50),
    ("A", d(2001), 999, None),
    ("A", d(2002), 0, 0),
    ("A", d(2003), -10, 10),
    ("A", d(2005), 40, 15),
    ("A", d(2026, 1, 1), 80, 30),
    ("B", d(2000, 1, 1), 0, 0),
    ("B", d(2025), 10, 5),
]

EXPECTED = {
    ("A", d(2000)): (100, -100, 50.0, -50.0),
    ("A", d(2002)): (150, -50, -100.0, -100.0),
    ("A", d(2005)): (-10, 10, -500.0, 50.0),
    ("B", d(2000, 1, 1)): (None, None, None, None),
    ("B", d(2025)): (0, 0, None, None),
}


def test_growth_uses_previous_clean_filing_and_signed_base(spark):
    ratios = ratios_df(
        spark,
        [ratio_row(siren=s, date_cloture_exercice=c, chiffre_d_affaires=ca, resultat_net=rn) for s, c, ca, rn in TIMELINE],
    )
    register = register_df(spark, [register_row(siren="A"), register_row(siren="B")])
    mart = kpi_mart(ratios, register, None)
    assert mart.columns == MART_COLUMNS
    got = {
        (r["siren"], r["date_cloture_exercice"]): (
            r["chiffre_d_affaires_n1"],
            r["resultat_net_n1"],
            r["taux_croissance_ca"],
            r["taux_croissance_resultat_net"],
        )
        for r in mart.collect()
    }
    assert got == EXPECTED


def test_version_only_in_ratios_gives_empty_mart(spark):
    other = dt.datetime(2025, 11, 3, 2, 0)
    ratios = ratios_df(spark, [ratio_row()])
    register = register_df(spark, [register_row(extraction_timestamp=other, extraction_date=other.date())])
    assert kpi_mart(ratios, register, resolve_version(ratios)).count() == 0


def test_older_complete_filing_beats_newer_incomplete_one_over_history(spark):
    old = dt.datetime(2025, 6, 2, 2, 0)
    rows = [
        ratio_row(ebe=111, extraction_timestamp=old, extraction_date=old.date()),
        ratio_row(ebe=None),
    ]
    out = clean_ratios(ratios_df(spark, rows), None).collect()
    assert [r["ebe"] for r in out] == [111]


def test_nan_counts_as_present(spark):
    out = clean_ratios(ratios_df(spark, [ratio_row(marge_ebe=float("nan"))]), None).collect()
    assert len(out) == 1


def test_no_versions_publishes_nothing(spark):
    ratios = ratios_df(spark, [ratio_row(extraction_timestamp=None, extraction_date=None)])
    register = register_df(spark, [register_row()])
    report = {r["view_name"]: r for r in pipeline.publish_views(spark, ratios, register, new_work_dir(spark, "test-views")).collect()}
    assert set(report) == {"v_ratios_cleaned", "v_stock_cleaned", "v_kpi_mart"}
    assert not any(r["ok"] for r in report.values())
    assert all(r["version"] is None for r in report.values())


def test_register_without_the_version_gives_no_companies(spark):
    other = dt.datetime(2025, 6, 2, 2, 0)
    register = register_df(spark, [register_row(extraction_timestamp=other, extraction_date=other.date())])
    version = resolve_version(ratios_df(spark, [ratio_row()]))
    assert clean_companies(register, version).count() == 0
