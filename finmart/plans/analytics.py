"""Jobs analysing the KPI mart at the current version, or over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analysis, markov, models
from . import context


def risk_class_by_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, companies and share per sector and global risk class."""
    return analysis.risk_class_by_sector(context.current_mart(spark, data_dir))


def alert_rates_by_company_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filings raising each alert per company size category."""
    return analysis.alert_rates_by_company_size(context.current_mart(spark, data_dir))


def solvency_zone_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and revenue per closing year and solvency zone."""
    return analysis.solvency_zone_by_year(context.current_mart(spark, data_dir))


def sector_year_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, net income and filings by sector and year, with sector subtotals and a grand total."""
    return analysis.sector_year_rollup(context.current_mart(spark, data_dir))


def top_growth_by_sector_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest revenue growths per sector and closing year."""
    return analysis.top_growth_by_sector_year(context.current_mart(spark, data_dir))


def company_latest_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest mart filing with its headline risk indicators."""
    return analysis.company_latest_kpis(context.current_mart(spark, data_dir))


def deteriorating_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose risk score rose against the company's previous mart filing."""
    return analysis.deteriorating_companies(context.current_mart(spark, data_dir))


def persistent_high_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive filings in the highest risk class."""
    return analysis.persistent_high_risk(context.current_mart(spark, data_dir))


def risk_transition_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of risk-class moves between consecutive filings."""
    return analysis.risk_transition_matrix(context.current_mart(spark, data_dir))


def risk_class_steady_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of each risk class implied by the filing-to-filing moves."""
    return markov.steady_state_shares(context.current_mart(spark, data_dir), spark)


def margin_peer_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each filing's gross operating margin among sector peers of the same year."""
    return analysis.margin_peer_rank(context.current_mart(spark, data_dir))


def ceased_companies_recent_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ceased companies with filings closing in 2024 or later."""
    return analysis.ceased_companies_recent_filings(context.current_mart(spark, data_dir))


def cash_cycle_by_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash conversion cycle statistics per sector."""
    return analysis.cash_cycle_by_sector(context.current_mart(spark, data_dir))


def approx_margin_quartiles_by_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of gross operating margin per sector over the whole-history mart."""
    return analysis.approx_margin_quartiles_by_sector(context.history_mart(spark, data_dir))


def approx_distinct_companies_by_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct companies per sector and closing year over the whole-history mart."""
    return analysis.approx_distinct_companies_by_sector(context.history_mart(spark, data_dir))


def approx_growth_median_by_sector_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median revenue growth per sector and closing year over the whole-history mart."""
    return analysis.approx_growth_median_by_sector_year(context.history_mart(spark, data_dir))


def kpi_peer_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer clusters of companies by their latest ratio profile."""
    return models.peer_clusters(context.current_mart(spark, data_dir))


def next_filing_loss_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a net loss in each company's next filing, for its latest filing."""
    return models.next_filing_loss(context.current_mart(spark, data_dir))


def sector_kpi_benchmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the headline ratios per sector and closing year, for peer benchmarking."""
    return analysis.sector_kpi_benchmarks(context.current_mart(spark, data_dir))
