"""Jobs without a SQL restatement, checked against brute-force computations in Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window

from finmart.operators import analysis, history, markov, models
from finmart.operators.cleaning import clean_companies, clean_ratios
from finmart.operators.versions import all_versions, newest_versions
from finmart.plans import analytics, cleaned, context, monitoring, pipeline
from finmart.schemas import COMPANY_ATTRIBUTES, MART_COLUMNS
from finmart.sources.tables import ratios_raw, register_raw


@pytest.fixture(scope="module")
def history_mart_rows(spark, sf01):
    return context.history_mart(spark, sf01).collect()


def test_steady_state_matches_long_average(spark, sf01):
    mart = context.current_mart(spark, sf01).select("siren", "date_cloture_exercice", "classe_risque_globale").collect()
    by_company = defaultdict(list)
    for r in mart:
        by_company[r["siren"]].append((r["date_cloture_exercice"], r["classe_risque_globale"]))
    classes = sorted({r["classe_risque_globale"] for r in mart})
    idx = {c: i for i, c in enumerate(classes)}
    counts = np.zeros((len(classes), len(classes)))
    for seq in by_company.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            counts[idx[a], idx[b]] += 1
    p = np.eye(len(classes))
    for i in range(len(classes)):
        if counts[i].sum():
            p[i] = counts[i] / counts[i].sum()
    pi = np.array([sum(1 for r in mart if r["classe_risque_globale"] == c) for c in classes], float) / len(mart)
    total, cur = np.zeros(len(classes)), pi.copy()
    steps = 20000
    for _ in range(steps):
        total += cur
        cur = cur @ p
    expected = total / steps
    got = {r["class"]: r["share"] for r in analytics.risk_class_steady_state_job(spark, sf01).collect()}
    assert set(got) == set(classes)
    for c in classes:
        assert got[c] == pytest.approx(expected[idx[c]], abs=1e-3)
    assert sum(got.values()) == pytest.approx(1.0)


def test_cesaro_limit_of_a_periodic_chain():
    p = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert markov.cesaro_limit(p) == pytest.approx(np.full((2, 2), 0.5))


def rank_ok(values, returned, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_approx_quartiles_within_rank_error(spark, sf01, history_mart_rows):
    groups = defaultdict(list)
    for r in history_mart_rows:
        if r["marge_ebe"] is not None:
            groups[r["secteur_activite"]].append(r["marge_ebe"])
    out = analytics.approx_margin_quartiles_by_sector_job(spark, sf01).collect()
    assert {r["secteur_activite"] for r in out} == set(groups)
    for r in out:
        vals = groups[r["secteur_activite"]]
        assert r["filings"] == len(vals)
        for p, col in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            assert rank_ok(vals, r[col], p), (r["secteur_activite"], col)


def test_approx_growth_median_within_rank_error(spark, sf01, history_mart_rows):
    groups = defaultdict(list)
    for r in history_mart_rows:
        if r["taux_croissance_ca"] is not None:
            groups[(r["secteur_activite"], r["date_cloture_exercice"].year)].append(r["taux_croissance_ca"])
    out = analytics.approx_growth_median_by_sector_year_job(spark, sf01).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["secteur_activite"], r["closing_year"])]
        assert r["filings"] == len(vals)
        values = sorted(vals)
        target = math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_growth"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_approx_distinct_within_five_percent(spark, sf01, history_mart_rows):
    groups = defaultdict(set)
    for r in history_mart_rows:
        groups[(r["secteur_activite"], r["date_cloture_exercice"].year)].add(r["siren"])
    out = analytics.approx_distinct_companies_by_sector_job(spark, sf01).collect()
    assert len(out) == len(groups)
    for r in out:
        exact = len(groups[(r["secteur_activite"], r["closing_year"])])
        assert abs(r["companies"] - exact) <= 0.05 * exact


def test_upserts_equal_whole_history_cleaning(spark, sf01):
    companies = pipeline.upsert_current_companies_job(spark, sf01)
    want = cleaned.clean_companies_history_job(spark, sf01)
    assert sorted(map(tuple, companies.collect())) == sorted(map(tuple, want.select(*companies.columns).collect()))
    filings = pipeline.upsert_current_filings_job(spark, sf01)
    want = cleaned.clean_ratios_history_job(spark, sf01)
    assert sorted(map(tuple, filings.collect()), key=str) == sorted(map(tuple, want.select(*filings.columns).collect()), key=str)
    assert filings.count() == filings.select("siren", "date_cloture_exercice").distinct().count()


def test_company_spans_against_versions(spark, sf01):
    reg = register_raw(spark, sf01)
    records = defaultdict(list)
    for v in all_versions(reg):
        for r in clean_companies(reg, v).collect():
            records[r["siren"]].append((r["extraction_timestamp"], tuple(r[c] for c in COMPANY_ATTRIBUTES)))
    expected = set()
    for siren, seq in records.items():
        starts = [i for i, (t, a) in enumerate(seq) if i == 0 or a != seq[i - 1][1]]
        for j, i in enumerate(starts):
            to = seq[starts[j + 1]][0] if j + 1 < len(starts) else None
            expected.add((siren, seq[i][0], to, to is None, *seq[i][1]))
    got = {tuple(r) for r in pipeline.company_history_scd2_job(spark, sf01).collect()}
    assert got == expected


def test_version_changes_against_pinned_cleanings(spark, sf01):
    raw = ratios_raw(spark, sf01)
    b, a = newest_versions(raw, 2)
    cols = [c for c in clean_ratios(raw, a).columns if c not in ("confidentiality", "extraction_timestamp", "extraction_date")]
    old = {(r["siren"], r["date_cloture_exercice"]): tuple(r) for r in clean_ratios(raw, a).select(*cols).collect()}
    new = {(r["siren"], r["date_cloture_exercice"]): tuple(r) for r in clean_ratios(raw, b).select(*cols).collect()}
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old:
            expected[k] = "added"
        elif k not in new:
            expected[k] = "removed"
        elif old[k] != new[k]:
            expected[k] = "changed"
    got = {(r["siren"], r["date_cloture_exercice"]): r["change"] for r in monitoring.version_changes_job(spark, sf01).collect()}
    assert got == expected


def test_materialized_mart_counts_match(spark, sf01):
    per_year = {r["closing_year"]: r["row_count"] for r in pipeline.materialize_kpi_mart_job(spark, sf01).collect()}
    mart = context.current_mart(spark, sf01)
    want = {r["y"]: r["n"] for r in mart.groupBy(F.year("date_cloture_exercice").alias("y")).agg(F.count("*").alias("n")).collect()}
    assert per_year == want


def test_publish_views_expose_the_pinned_tables(spark, sf01):
    report = {r["view_name"]: r for r in pipeline.publish_views_job(spark, sf01).collect()}
    assert all(r["ok"] for r in report.values())
    assert spark.table("v_kpi_mart").count() == context.current_mart(spark, sf01).count()
    assert spark.table("v_kpi_mart").columns == MART_COLUMNS


def test_keep_list_export_columns(spark, sf01):
    df = pipeline.keep_columns_export_job(spark, sf01)
    assert "taux_croissance_resultat_net" in df.columns
    assert len(df.columns) == len(set(df.columns))
    assert "trancheEffectifsUniteLegale" not in df.columns


def test_peer_clusters_cover_each_company_once(spark, sf01):
    out = analytics.kpi_peer_clusters_job(spark, sf01)
    rows = out.collect()
    latest = analysis.company_latest_kpis(context.current_mart(spark, sf01)).count()
    assert len(rows) == latest == len({r["siren"] for r in rows})
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["cluster"]] += 1
        assert r["distance"] >= 0
    assert all(sizes[r["cluster"]] == r["cluster_size"] for r in rows)


def signal_mart(spark, companies=300, years=5):
    """Made-up filings for the test: a company's next filing is a loss exactly when its debt ratio is above 100."""
    rng = random.Random(7)
    rows = []
    for c in range(companies):
        for y in range(years):
            debt = rng.uniform(0, 200)
            rows.append((f"{c:09d}", dt.date(2015 + y, 12, 31), debt, rng.uniform(0, 60)))
    df = spark.createDataFrame(rows, "siren string, date_cloture_exercice date, taux_d_endettement double, autonomie_financiere double")
    w = Window.partitionBy("siren").orderBy("date_cloture_exercice")
    prev_debt = F.lag("taux_d_endettement").over(w)
    df = df.withColumn("resultat_net", F.when(prev_debt > 100, F.lit(-1000)).otherwise(F.lit(1000)).cast("bigint"))
    extra = [c for c in models.LOSS_FEATURES if c not in df.columns and c != "current_loss"]
    return df.select("*", *[F.lit(0.0).alias(c) for c in extra], F.lit("S").alias("secteur_activite"))


def test_loss_model_learns_a_planted_signal_on_held_out_companies(spark):
    rows = models.loss_training_rows(signal_mart(spark)).where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64("siren"), F.lit(5)) == 0
    model = models.fit_loss_model(rows.where(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(rows.where(held_out))
    )
    assert auc > 0.95


def test_loss_probabilities_match_the_base_rate(spark, sf01):
    mart = context.current_mart(spark, sf01)
    scored = analytics.next_filing_loss_model_job(spark, sf01)
    rows = scored.collect()
    assert len(rows) == mart.select("siren").distinct().count()
    assert all(0.0 <= r["loss_probability"] <= 1.0 for r in rows)
    labels = models.loss_training_rows(mart).where(F.col("label").isNotNull())
    base = labels.agg(F.avg("label")).first()[0]
    model = models.fit_loss_model(labels)
    mean_p = model.transform(labels).select(vector_to_array("probability")[1].alias("p")).agg(F.avg("p")).first()[0]
    assert abs(mean_p - base) < 0.02


def test_remerging_a_version_changes_nothing(spark, sf01):
    reg = register_raw(spark, sf01)
    versions = all_versions(reg)
    stored = None
    for v in versions:
        stored = history.merge_latest(stored, clean_companies(history.stamped_at(reg, v), None), ["siren"])
    before = sorted(map(tuple, stored.collect()))
    for v in (versions[-1], versions[0]):
        again = history.merge_latest(stored, clean_companies(history.stamped_at(reg, v), None), ["siren"])
        assert sorted(map(tuple, again.collect())) == before


def test_preview_is_the_key_ordered_top(spark, sf01):
    mart = context.current_mart(spark, sf01)
    keys = ["siren", "date_cloture_exercice"]
    got = [(r["siren"], r["date_cloture_exercice"]) for r in analysis.preview(mart, 10, keys).collect()]
    want = sorted((r["siren"], r["date_cloture_exercice"]) for r in mart.select(*keys).collect())[:10]
    assert got == want
