"""Jobs publishing the clean tables, the KPI groups per filing and the mart.

Each job takes a Spark session and the folder holding the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import legal_form_label, sector_label
from ..operators import kpis
from ..operators.cleaning import clean_companies, clean_ratios, complete_companies, latest_per_key
from ..operators.growth import with_growth
from ..operators.versions import at_version
from ..schemas import FILING_KEY, GROWTH_COLUMNS, SIREN
from ..sources.tables import ratios_raw, register_raw
from . import context


def clean_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete filing per company and closing date at the current version."""
    return context.current_clean_ratios(spark, data_dir)


def clean_ratios_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest complete filing per company and closing date across all batches."""
    return clean_ratios(ratios_raw(spark, data_dir), None)


def clean_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled register records at the current (ratio) version."""
    return context.current_clean_companies(spark, data_dir)


def clean_companies_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid register record per company across all batches."""
    return clean_companies(register_raw(spark, data_dir), None)


def margin_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin ratios on revenue, gross-operating-margin class and net-loss alert per clean filing."""
    return kpis.kpi_group(context.current_clean_ratios(spark, data_dir), kpis.MARGIN_KPIS)


def solvency_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solvency zone and the three solvency alerts per clean filing."""
    return kpis.kpi_group(context.current_clean_ratios(spark, data_dir), kpis.SOLVENCY_KPIS)


def liquidity_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity, self-financing and repayment classes with their alerts per clean filing."""
    return kpis.kpi_group(context.current_clean_ratios(spark, data_dir), kpis.LIQUIDITY_KPIS)


def working_capital_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash conversion cycle and working-capital day classes per clean filing."""
    return kpis.kpi_group(context.current_clean_ratios(spark, data_dir), kpis.WORKING_CAPITAL_KPIS)


def risk_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-alert count, simple risk score, global risk class and signal per clean filing."""
    return kpis.kpi_group(context.current_clean_ratios(spark, data_dir), kpis.RISK_KPIS)


def growth_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous filing's revenue and net income and the growth rates against them."""
    filings = context.current_clean_ratios(spark, data_dir)
    return with_growth(filings).select(*FILING_KEY, *GROWTH_COLUMNS)


def _current_valid_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    v = context.current_version(spark, data_dir)
    return latest_per_key(complete_companies(at_version(register_raw(spark, data_dir), v)), [SIREN])


def legal_form_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal-form family label of each clean company, with the raw code."""
    df = _current_valid_companies(spark, data_dir)
    return df.select(
        SIREN, "categorieJuridiqueUniteLegale", legal_form_label("categorieJuridiqueUniteLegale").alias("categorieJuridique")
    )


def sector_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro sector of each clean company, with the raw activity code."""
    df = _current_valid_companies(spark, data_dir)
    return df.select(
        SIREN, "activitePrincipaleUniteLegale", sector_label("activitePrincipaleUniteLegale").alias("secteur_activite")
    )


def register_recodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, size, social-economy and status labels of each clean company."""
    return context.current_clean_companies(spark, data_dir).select(
        SIREN, "categorie_effectif", "categorie_entreprise", "ess_recodee", "etat_administratif"
    )


def kpi_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 61-column KPI mart at the current version."""
    return context.current_mart(spark, data_dir)


def kpi_mart_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart over the whole history."""
    return context.history_mart(spark, data_dir)

