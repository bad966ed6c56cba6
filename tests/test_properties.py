"""Properties of cleaning and scoring on generated inputs with NULLs, repeats and ties."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finmart.operators.cleaning import clean_ratios
from finmart.operators.kpis import with_kpis
from finmart.schemas import RATIO_REQUIRED

from .rows import ratio_row, ratios_df

STAMPS = [None, dt.datetime(2025, 6, 2, 2, 0), dt.datetime(2025, 12, 1, 14, 30, 15)]

rows_strategy = st.lists(
    st.fixed_dictionaries(
        {
            # "01" and "1" are different identifiers: keys compare exactly.
            "siren": st.sampled_from(["000000001", "000000002", "1", "01"]),
            "date_cloture_exercice": st.sampled_from([dt.date(2020, 12, 31), dt.date(2021, 12, 31)]),
            "extraction_timestamp": st.sampled_from(STAMPS),
            "ebe": st.one_of(st.none(), st.integers(-5, 5)),
            "type_bilan": st.sampled_from(["C", "S", None]),
            "taux_d_endettement": st.one_of(st.none(), st.sampled_from([-10.0, 80.0, 150.0, 151.0])),
            "autonomie_financiere": st.sampled_from([14.0, 15.0, 20.0, 25.0]),
            "ratio_de_liquidite": st.sampled_from([0.9, 1.0, 1.5]),
            "capacite_de_remboursement": st.sampled_from([3.0, 5.0, 6.0]),
            "poids_bfr_exploitation_sur_ca_jours": st.sampled_from([-10.0, 60.0, 61.0]),
        }
    ),
    min_size=1,
    max_size=12,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, items):
    rows = []
    for item in items:
        stamp = item["extraction_timestamp"]
        rows.append(ratio_row(**item, extraction_date=stamp.date() if stamp else None))
    return rows


def complete(row):
    return all(row[c] is not None for c in RATIO_REQUIRED)


@SETTINGS
@given(items=rows_strategy)
def test_cleaning_keeps_one_newest_complete_row_per_key(spark, items):
    rows = build(spark, items)
    out = clean_ratios(ratios_df(spark, rows), None).collect()
    keys = [(r["siren"], r["date_cloture_exercice"]) for r in out]
    assert len(keys) == len(set(keys))
    expected_keys = {(r["siren"], r["date_cloture_exercice"]) for r in rows if complete(r)}
    assert set(keys) == expected_keys
    for r in out:
        candidates = [x for x in rows if complete(x) and (x["siren"], x["date_cloture_exercice"]) == (r["siren"], r["date_cloture_exercice"])]
        stamps = [x["extraction_timestamp"] for x in candidates if x["extraction_timestamp"] is not None]
        assert r["extraction_timestamp"] == (max(stamps) if stamps else None)
    reversed_out = clean_ratios(ratios_df(spark, list(reversed(rows))), None).collect()
    assert sorted(map(tuple, reversed_out), key=str) == sorted(map(tuple, out), key=str)


@SETTINGS
@given(items=rows_strategy)
def test_score_is_twenty_points_per_hard_alert(spark, items):
    out = with_kpis(ratios_df(spark, build(spark, items))).collect()
    for r in out:
        assert 0 <= r["nb_alertes_dures"] <= 5
        assert r["score_risque_simple"] == 20 * r["nb_alertes_dures"]
        assert r["alerte_solvabilite"] == (r["alerte_endettement_flag"] or r["alerte_autonomie_flag"])
        expected_class = "FAIBLE" if r["score_risque_simple"] < 25 else "MOYEN" if r["score_risque_simple"] < 60 else "ÉLEVÉ"
        assert r["classe_risque_globale"] == expected_class
