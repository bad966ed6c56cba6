"""Shared inputs of the jobs: the histories of a data folder and their current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_companies, clean_ratios
from ..operators.mart import kpi_mart
from ..operators.versions import resolve_version
from ..sources.tables import ratios_raw, register_raw


def current_version(spark: SparkSession, data_dir: str, requested: str | None = None) -> int | None:
    """The version the mart is built on: the requested one if present, else the newest ratio stamp."""
    return resolve_version(ratios_raw(spark, data_dir), requested)


def current_clean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete filings at the current version, one per company and closing date."""
    return clean_ratios(ratios_raw(spark, data_dir), current_version(spark, data_dir))


def current_clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled register records at the current (ratio) version, one per company."""
    return clean_companies(register_raw(spark, data_dir), current_version(spark, data_dir))


def current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart at the current version."""
    return kpi_mart(ratios_raw(spark, data_dir), register_raw(spark, data_dir), current_version(spark, data_dir))


def history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI mart over the whole history: newest complete filing and newest valid record per key."""
    return kpi_mart(ratios_raw(spark, data_dir), register_raw(spark, data_dir), None)
