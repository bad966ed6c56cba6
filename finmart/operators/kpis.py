"""Financial KPIs of a clean filing: margins, solvency, liquidity, working capital and risk.

Each KPI is a column expression over the filing's own values, so the whole
set is one projection evaluated in generated code. NULL inputs never raise
a flag: a flag is false where its comparison is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions.classify import classify, compare, count_true, flag
from ..schemas import FILING_KEY, KPI_COLUMNS

REVENUE = "chiffre_d_affaires"
DEBT = "taux_d_endettement"
EQUITY = "autonomie_financiere"
LIQUIDITY = "ratio_de_liquidite"
REPAY = "capacite_de_remboursement"
BFR_DAYS = "poids_bfr_exploitation_sur_ca_jours"


def ratio_to_revenue(amount: str) -> Column:
    """amount / revenue as a plain fraction; NULL at zero revenue."""
    return F.try_divide(F.col(amount).cast("double"), F.col(REVENUE).cast("double"))


def solvency_zone() -> Column:
    """Solvency zone from debt and equity ratios; either NULL gives 'NON CLASSE'."""
    healthy, watch, high = R.SOLVENCY_ZONES
    return (
        F.when(F.col(DEBT).isNull() | F.col(EQUITY).isNull(), F.lit(R.UNCLASSIFIED))
        .when(compare(DEBT, "<=", R.SOLVENCY_HEALTHY_MAX_DEBT) & compare(EQUITY, ">=", R.SOLVENCY_HEALTHY_MIN_EQUITY), F.lit(healthy))
        .when(compare(DEBT, "<=", R.SOLVENCY_WATCH_MAX_DEBT) & compare(EQUITY, ">=", R.SOLVENCY_WATCH_MIN_EQUITY), F.lit(watch))
        .otherwise(F.lit(high))
    )


def hard_alert_count() -> Column:
    """How many of the five hard alerts hold, NULL inputs counting as not raised."""
    return count_true(compare(c, op, bound) for c, op, bound in R.HARD_ALERTS)


def risk_score(alerts: Column) -> Column:
    """Simple risk score: 20 points per hard alert, capped at 100."""
    return F.least(F.lit(R.MAX_RISK_SCORE), alerts * R.POINTS_PER_ALERT).cast("bigint")


def kpi_expressions() -> dict[str, Column]:
    """KPI name -> expression over a clean filing's columns, in mart order."""
    debt_alert = compare(DEBT, ">", R.DEBT_ALERT_ABOVE)
    equity_alert = compare(EQUITY, "<", R.EQUITY_ALERT_BELOW)
    alerts = hard_alert_count()
    score = risk_score(alerts)
    exprs = {
        "marge_brute_sur_ca": ratio_to_revenue("marge_brute"),
        "resultat_net_sur_ca": ratio_to_revenue("resultat_net"),
        "classe_marge_ebe": classify("marge_ebe", R.MARGIN_EBE_BANDS, R.MARGIN_EBE_TOP),
        "zone_solvabilite": solvency_zone(),
        "alerte_endettement_flag": flag(debt_alert),
        "alerte_autonomie_flag": flag(equity_alert),
        "alerte_solvabilite": flag(debt_alert) | flag(equity_alert),
        "zone_liquidite": classify(LIQUIDITY, R.LIQUIDITY_BANDS, R.LIQUIDITY_TOP, R.UNCLASSIFIED),
        "alerte_liquidite_flag": flag(compare(LIQUIDITY, "<", R.LIQUIDITY_ALERT_BELOW)),
        "classe_caf_sur_ca": classify("caf_sur_ca", R.CAF_BANDS, R.CAF_TOP, R.UNCLASSIFIED),
        "zone_capacite_remboursement": classify(REPAY, R.REPAYMENT_BANDS, R.REPAYMENT_TOP, R.UNCLASSIFIED),
        "cycle_conversion_tresorerie_jours": (
            F.col("rotation_des_stocks_jours") + F.col("credit_clients_jours") - F.col("credit_fournisseurs_jours")
        ).cast("double"),
        "zone_bfr_jours": classify(BFR_DAYS, R.BFR_ZONE_BANDS, R.BFR_ZONE_TOP, R.UNCLASSIFIED),
        "alerte_bfr": flag(compare(BFR_DAYS, ">", R.BFR_ALERT_ABOVE)),
        "classe_bfr_jours": classify(BFR_DAYS, R.BFR_CLASS_BANDS, R.BFR_CLASS_TOP),
        "zone_rotation_stocks": classify(
            "rotation_des_stocks_jours", R.STOCK_ROTATION_BANDS, R.STOCK_ROTATION_TOP, R.UNCLASSIFIED
        ),
        "zone_credit_clients": classify(
            "credit_clients_jours", R.CREDIT_DAYS_BANDS, R.CREDIT_DAYS_TOP, R.UNCLASSIFIED
        ),
        "zone_credit_fournisseurs": classify(
            "credit_fournisseurs_jours", R.CREDIT_DAYS_BANDS, R.CREDIT_DAYS_TOP, R.UNCLASSIFIED
        ),
        "alerte_resultat_net_negatif": flag(compare("resultat_net", "<", 0)),
        "alerte_remboursement_flag": flag(compare(REPAY, ">", R.REPAYMENT_ALERT_ABOVE)),
        "nb_alertes_dures": alerts,
        "score_risque_simple": score,
        "classe_risque_globale": classify(score, R.RISK_CLASS_BANDS, R.RISK_CLASS_TOP, R.UNCLASSIFIED),
        "signal_risque": classify(score, R.RISK_SIGNAL_BANDS, R.RISK_SIGNAL_TOP),
    }
    assert list(exprs) == KPI_COLUMNS
    return exprs


def with_kpis(df: DataFrame) -> DataFrame:
    """Add all 24 KPI columns after the filing's own columns."""
    return df.select("*", *[e.alias(n) for n, e in kpi_expressions().items()])


# KPI groups, as published per clean filing.
MARGIN_KPIS = ["marge_brute_sur_ca", "resultat_net_sur_ca", "classe_marge_ebe", "alerte_resultat_net_negatif"]
SOLVENCY_KPIS = ["zone_solvabilite", "alerte_endettement_flag", "alerte_autonomie_flag", "alerte_solvabilite"]
LIQUIDITY_KPIS = [
    "zone_liquidite",
    "alerte_liquidite_flag",
    "classe_caf_sur_ca",
    "zone_capacite_remboursement",
    "alerte_remboursement_flag",
]
WORKING_CAPITAL_KPIS = [
    "cycle_conversion_tresorerie_jours",
    "zone_bfr_jours",
    "alerte_bfr",
    "classe_bfr_jours",
    "zone_rotation_stocks",
    "zone_credit_clients",
    "zone_credit_fournisseurs",
]
RISK_KPIS = ["nb_alertes_dures", "score_risque_simple", "classe_risque_globale", "signal_risque"]


def kpi_group(df: DataFrame, names: list[str]) -> DataFrame:
    """The filing key and the named KPIs, computed only for those names."""
    exprs = kpi_expressions()
    return df.select(*FILING_KEY, *[exprs[n].alias(n) for n in names])
