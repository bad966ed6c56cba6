"""KPI classes and alerts on hand-worked cases, including NULL inputs that cleaning would drop."""

import pytest

from finmart.operators.kpis import with_kpis

from .rows import ratio_row, ratios_df

RISK_CASES = [
    # debt, equity, liquidity, repay, bfr -> zone, solvency alert, alerts, score, class, signal
    ((80, 25, 1, 5, 60), ("SAIN", False, 0, 0, "FAIBLE", "OK")),
    ((80, 20, 1, 5, 60), ("VIGILANCE", False, 0, 0, "FAIBLE", "OK")),
    ((150, 15, 1, 5, 60), ("VIGILANCE", True, 0, 0, "FAIBLE", "OK")),
    ((151, 15, 1, 5, 60), ("RISQUE ÉLEVÉ", True, 1, 20, "FAIBLE", "OK")),
    ((151, 14, 1, 5, 60), ("RISQUE ÉLEVÉ", True, 2, 40, "MOYEN", "OK")),
    ((151, 14, 0.9, 5, 60), ("RISQUE ÉLEVÉ", True, 3, 60, "ÉLEVÉ", "Vigilance")),
    ((151, 14, 0.9, 6, 60), ("RISQUE ÉLEVÉ", True, 4, 80, "ÉLEVÉ", "Critique")),
    ((151, 14, 0.9, 6, 61), ("RISQUE ÉLEVÉ", True, 5, 100, "ÉLEVÉ", "Critique")),
    ((None, 14, None, None, None), ("NON CLASSE", True, 1, 20, "FAIBLE", "OK")),
]


@pytest.mark.parametrize("inputs,expected", RISK_CASES)
def test_risk_cases(spark, inputs, expected):
    debt, equity, liq, repay, bfr = inputs
    row = ratio_row(
        taux_d_endettement=None if debt is None else float(debt),
        autonomie_financiere=float(equity),
        ratio_de_liquidite=None if liq is None else float(liq),
        capacite_de_remboursement=None if repay is None else float(repay),
        poids_bfr_exploitation_sur_ca_jours=None if bfr is None else float(bfr),
    )
    out = with_kpis(ratios_df(spark, [row])).first()
    got = (
        out["zone_solvabilite"],
        out["alerte_solvabilite"],
        out["nb_alertes_dures"],
        out["score_risque_simple"],
        out["classe_risque_globale"],
        out["signal_risque"],
    )
    assert got == expected


BOUNDARIES = [
    ("marge_ebe", 0.0, "classe_marge_ebe", "0–5%"),
    ("marge_ebe", 20.0, "classe_marge_ebe", ">20%"),
    ("marge_ebe", None, "classe_marge_ebe", ">20%"),
    ("ratio_de_liquidite", 1.0, "zone_liquidite", "VIGILANCE"),
    ("ratio_de_liquidite", 1.5, "zone_liquidite", "CONFORTABLE"),
    ("ratio_de_liquidite", None, "zone_liquidite", "NON CLASSE"),
    ("caf_sur_ca", 2.0, "classe_caf_sur_ca", "2–4%"),
    ("caf_sur_ca", 8.0, "classe_caf_sur_ca", ">8%"),
    ("capacite_de_remboursement", -1.0, "zone_capacite_remboursement", "CONFORTABLE"),
    ("capacite_de_remboursement", 3.0, "zone_capacite_remboursement", "CONFORTABLE"),
    ("capacite_de_remboursement", 5.0, "zone_capacite_remboursement", "VIGILANCE"),
    ("poids_bfr_exploitation_sur_ca_jours", 0.0, "zone_bfr_jours", "MODÉRÉ"),
    ("poids_bfr_exploitation_sur_ca_jours", 30.0, "zone_bfr_jours", "MODÉRÉ"),
    ("poids_bfr_exploitation_sur_ca_jours", 60.0, "zone_bfr_jours", "ÉLEVÉ"),
    ("poids_bfr_exploitation_sur_ca_jours", -0.5, "zone_bfr_jours", "BFR NÉGATIF (RESSOURCE)"),
    ("poids_bfr_exploitation_sur_ca_jours", -10.0, "classe_bfr_jours", "-10–0 j"),
    ("poids_bfr_exploitation_sur_ca_jours", -10.5, "classe_bfr_jours", "<-10 j"),
    ("poids_bfr_exploitation_sur_ca_jours", 40.0, "classe_bfr_jours", ">40 j"),
    ("poids_bfr_exploitation_sur_ca_jours", None, "classe_bfr_jours", ">40 j"),
    ("rotation_des_stocks_jours", 30.0, "zone_rotation_stocks", "RAPIDE"),
    ("rotation_des_stocks_jours", 60.0, "zone_rotation_stocks", "NORMAL"),
    ("rotation_des_stocks_jours", 61.0, "zone_rotation_stocks", "LENT"),
    ("credit_clients_jours", 60.0, "zone_credit_clients", "NORMAL"),
    ("credit_fournisseurs_jours", 61.0, "zone_credit_fournisseurs", "LONG"),
    ("credit_fournisseurs_jours", None, "zone_credit_fournisseurs", "NON CLASSE"),
]


@pytest.mark.parametrize("column,value,output,label", BOUNDARIES)
def test_class_boundaries(spark, column, value, output, label):
    out = with_kpis(ratios_df(spark, [ratio_row(**{column: value})])).first()
    assert out[output] == label


def test_labels_use_en_dash_and_precomposed_accents(spark):
    out = with_kpis(ratios_df(spark, [ratio_row(marge_ebe=1.0)])).first()
    assert out["classe_marge_ebe"] == "0–5%"
    assert "́" not in out["zone_solvabilite"] + out["zone_bfr_jours"]


def test_ratios_on_revenue_are_fractions_and_null_at_zero_revenue(spark):
    rows = [ratio_row(siren="1", chiffre_d_affaires=200, marge_brute=50, resultat_net=-20), ratio_row(siren="2", chiffre_d_affaires=0)]
    out = {r["siren"]: r for r in with_kpis(ratios_df(spark, rows)).collect()}
    assert out["1"]["marge_brute_sur_ca"] == 0.25
    assert out["1"]["resultat_net_sur_ca"] == -0.1
    assert out["1"]["alerte_resultat_net_negatif"] is True
    assert out["2"]["marge_brute_sur_ca"] is None and out["2"]["resultat_net_sur_ca"] is None


def test_flags_are_never_null(spark):
    row = ratio_row(taux_d_endettement=None, autonomie_financiere=None, ratio_de_liquidite=None,
                    capacite_de_remboursement=None, poids_bfr_exploitation_sur_ca_jours=None, resultat_net=None)
    out = with_kpis(ratios_df(spark, [row])).first()
    for flag in ["alerte_endettement_flag", "alerte_autonomie_flag", "alerte_solvabilite", "alerte_liquidite_flag",
                 "alerte_bfr", "alerte_resultat_net_negatif", "alerte_remboursement_flag"]:
        assert out[flag] is False
    assert out["nb_alertes_dures"] == 0
    assert out["cycle_conversion_tresorerie_jours"] == 15.0


def test_nan_meets_no_solvency_threshold(spark):
    rows = [ratio_row(taux_d_endettement=d, autonomie_financiere=e) for d, e in ((50.0, float("nan")), (float("nan"), 40.0))]
    assert [r[0] for r in with_kpis(ratios_df(spark, rows)).select("zone_solvabilite").collect()] == ["RISQUE ÉLEVÉ"] * 2
