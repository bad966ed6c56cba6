"""Register imports and repairs, credit files and the test of the risk score, against plain restatements."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from finmart.operators.cleaning import clean_companies
from finmart.operators.mart import kpi_mart
from finmart.operators.versions import all_versions, resolve_version
from finmart.plans import companies, pipeline
from finmart.session import new_work_dir
from finmart.sources.tables import ratios_raw, register_raw

from .compare import spark_rows
from .rows import STAMP, ratio_row, ratios_df, register_df, register_row


@pytest.fixture
def store(spark):
    return new_work_dir(spark, "test-companies")


def test_an_export_is_imported_once(spark, sf001, store, tmp_path):
    path = tmp_path / "stock_entreprises__2026-02-02_02-00-00.csv"  # made-up companies
    path.write_text('siren,denominationUniteLegale,extraction_timestamp\n001,"A ""B""\nC",\n002,D,2026-01-01T00:00:00.000000Z\n', encoding="utf-8")
    before = pipeline.histories(spark, sf001, store)[1].count()
    out = companies.import_register_csv(spark, str(path), sf001, store)
    found = out.select("siren", "denominationUniteLegale", F.unix_seconds("extraction_timestamp"), F.col("extraction_date").cast("string"))
    utc = lambda *day: int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, found.collect())) == [("001", 'A "B"\nC', utc(2026, 2, 2, 2), "2026-02-02"), ("002", "D", utc(2026, 1, 1), None)]
    assert companies.import_register_csv(spark, str(path), sf001, store).count() == 0
    assert pipeline.histories(spark, sf001, store)[1].count() == before + 2
    with pytest.raises(ValueError):
        companies.import_register_csv(spark, str(tmp_path / "unnamed.csv"), sf001, store)


def test_only_short_numbers_are_padded(spark):
    values = ["1", "12345678", "123456789", "1234567890", "", " 12", "12\n", "12a", "١٢", None]
    out = spark.createDataFrame([(v,) for v in values], "siren string").select(companies.padded_siren()).collect()
    assert [r[0] for r in out] == ["000000001", "012345678", *values[2:]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_ids_bring_filings_back(spark, data_root, store, folder):
    data_dir = f"{data_root}/{folder}"
    before = pipeline.histories(spark, data_dir, store)
    known = {tuple(r) for r in kpi_mart(*before, resolve_version(before[0])).select("siren", "date_cloture_exercice").collect()}
    sizes = [df.count() for df in before]
    out = companies.repair_company_ids_job(spark, data_dir, store)
    rows = out.collect()
    after = pipeline.histories(spark, data_dir, store)
    assert [df.count() for df in after] == sizes
    assert all(r["recovered"] == ((r["siren"], r["date_cloture_exercice"]) not in known) for r in rows)
    assert spark_rows(out.drop("recovered")) == spark_rows(kpi_mart(*after, resolve_version(after[0])).select(*out.columns[:-1]))
    assert not any(df.where(F.col("siren").rlike(r"\A[0-9]{1,8}\z")).count() for df in after)
    again = companies.repair_company_ids_job(spark, data_dir, store)
    assert again.where("recovered").count() == 0 and again.count() == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dossiers_hold_the_whole_mart(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ratios, register = ratios_raw(spark, data_dir), register_raw(spark, data_dir)
    filings, labels = defaultdict(list), {}
    for r in kpi_mart(ratios, register, resolve_version(ratios)).collect():
        filings[r["siren"]].append(tuple(r[c] for c in companies.DOSSIER_FILING))
        labels[r["siren"]] = tuple(r[c] for c in companies.DOSSIER_LABELS)
    out = companies.company_dossiers_job(spark, data_dir).collect()
    assert len(out) == len(filings) > 0
    for r in out:
        assert [tuple(f) for f in r["filings"]] == sorted(filings[r["siren"]], key=lambda f: f[0])
        assert tuple(r[c] for c in companies.DOSSIER_LABELS) == labels[r["siren"]]


def test_a_dossier_has_the_name_of_the_kept_record(spark):
    old = register_row(denominationUniteLegale="VALIDE", nomUniteLegale="É")
    mart = kpi_mart(ratios_df(spark, [ratio_row()]), register_df(spark, [old]))
    register = register_df(spark, [old, register_row(denominationUniteLegale="INVALIDE", categorieEntreprise=None, nomUniteLegale="Z")])
    assert companies.company_dossiers(mart, register).first()["denominationUniteLegale"] == "VALIDE"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_one_mart_for_each_version(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ratios, register = ratios_raw(spark, data_dir), register_raw(spark, data_dir)
    status = {v: dict(clean_companies(register, v).select("siren", "etat_administratif").collect()) for v in all_versions(register)}
    expected = defaultdict(lambda: [0, 0])
    for v in all_versions(ratios):
        latest = {}
        for r in kpi_mart(ratios, register, v).select("siren", "date_cloture_exercice", "score_risque_simple", "etat_administratif").collect():
            latest[r[0]] = max(latest.get(r[0], r[1:]), r[1:])
        for siren, (_, score, now) in latest.items():
            later = [status[w][siren] for w in sorted(status) if w > v and siren in status[w]]
            if now == "ACTIF" and later:
                expected[v, score][0] += 1
                expected[v, score][1] += later[-1] == "CESSÉ"
    out = companies.risk_score_backtest_job(spark, data_dir).select(F.unix_micros("version"), "score_risque_simple", "companies", "ceased", "ceased_share").collect()
    assert Counter(map(tuple, out)) == Counter((*k, n, c, c / n) for k, (n, c) in expected.items())


def test_backtest_judges_a_score_by_later_records_only(spark):
    later = STAMP + dt.timedelta(days=30)
    register = [register_row(), register_row(etatAdministratifUniteLegale="C", extraction_timestamp=later), register_row(siren="000000002")]
    ratios = [ratio_row(), ratio_row(siren="000000002"), ratio_row(extraction_timestamp=later)]
    out = companies.risk_score_backtest(ratios_df(spark, ratios), register_df(spark, register)).collect()
    assert [(r["companies"], r["ceased"], r["ceased_share"]) for r in out] == [(1, 1, 1.0)]
