"""Each job against its DuckDB restatement in finmart/plans/sql, at sf0.01 and on the odd tables."""

import pytest

from finmart.plans import analytics, cleaned, monitoring, pipeline
from finmart.plans.oracle import ORACLE_SQL

from .compare import diff, duckdb_rows, duckdb_with_tables, spark_rows

JOBS = {
    "kpi_mart": cleaned.kpi_mart_job,
    "clean_ratios_history": cleaned.clean_ratios_history_job,
    "batch_files": monitoring.batch_files_job,
    "latest_batch_on_date": monitoring.latest_batch_on_date_job,
    "malformed_landing_paths": monitoring.malformed_landing_paths_job,
    "duplicate_filing_keys": monitoring.duplicate_filing_keys_job,
    "clean_ratios": cleaned.clean_ratios_job,
    "clean_companies": cleaned.clean_companies_job,
    "legal_form_labels": cleaned.legal_form_labels_job,
    "sector_labels": cleaned.sector_labels_job,
    "register_recodes": cleaned.register_recodes_job,
    "margin_kpis": cleaned.margin_kpis_job,
    "solvency_kpis": cleaned.solvency_kpis_job,
    "liquidity_kpis": cleaned.liquidity_kpis_job,
    "working_capital_kpis": cleaned.working_capital_kpis_job,
    "risk_score": cleaned.risk_score_job,
    "growth_rates": cleaned.growth_rates_job,
    "risk_class_by_sector": analytics.risk_class_by_sector_job,
    "alert_rates_by_company_size": analytics.alert_rates_by_company_size_job,
    "solvency_zone_by_year": analytics.solvency_zone_by_year_job,
    "sector_year_rollup": analytics.sector_year_rollup_job,
    "top_growth_by_sector_year": analytics.top_growth_by_sector_year_job,
    "company_latest_kpis": analytics.company_latest_kpis_job,
    "deteriorating_companies": analytics.deteriorating_companies_job,
    "persistent_high_risk": analytics.persistent_high_risk_job,
    "risk_transition_matrix": analytics.risk_transition_matrix_job,
    "margin_peer_rank": analytics.margin_peer_rank_job,
    "ceased_companies_recent_filings": analytics.ceased_companies_recent_filings_job,
    "cash_cycle_by_sector": analytics.cash_cycle_by_sector_job,
    "mart_exclusion_counts": monitoring.mart_exclusion_counts_job,
    "orphan_filings": monitoring.orphan_filings_job,
    "list_versions": monitoring.list_versions_job,
    "version_coverage": monitoring.version_coverage_job,
    "unstamped_rows_report": monitoring.unstamped_rows_report_job,
    "repeated_load_rows": monitoring.repeated_load_rows_job,
    "siren_format_issues": monitoring.siren_format_issues_job,
    "unrecognised_register_codes": monitoring.unrecognised_register_codes_job,
    "unmatched_activity_codes": monitoring.unmatched_activity_codes_job,
    "scan_landing": monitoring.scan_landing_job,
    "parse_landing_paths": monitoring.parse_landing_paths_job,
    "list_batches": monitoring.list_batches_job,
    "latest_batch": monitoring.latest_batch_job,
    "count_files_by_source": monitoring.count_files_by_source_job,
    "late_landed_files": monitoring.late_landed_files_job,
    "incomplete_ratio_rows": pipeline.incomplete_ratio_rows_job,
    "incomplete_company_rows": pipeline.incomplete_company_rows_job,
    "clean_companies_history": cleaned.clean_companies_history_job,
    "upsert_current_companies": pipeline.upsert_current_companies_job,
    "upsert_current_filings": pipeline.upsert_current_filings_job,
    "recent_batches": monitoring.recent_batches_job,
    "version_history": monitoring.version_history_job,
    "version_changes": monitoring.version_changes_job,
    "register_version_changes": monitoring.register_version_changes_job,
    "company_history_scd2": pipeline.company_history_scd2_job,
    "table_row_counts": monitoring.table_row_counts_job,
    "resolve_version": monitoring.resolve_version_job,
    "stamp_unstamped_history": pipeline.stamp_unstamped_history_job,
    "land_snapshot": pipeline.land_snapshot_job,
    "materialize_kpi_mart": pipeline.materialize_kpi_mart_job,
    "materialize_clean_tables": pipeline.materialize_clean_tables_job,
    "publish_views": pipeline.publish_views_job,
    "keep_columns_export": pipeline.keep_columns_export_job,
    "sector_kpi_benchmarks": analytics.sector_kpi_benchmarks_job,
    "register_churn": monitoring.register_churn_job,
}


def test_every_sql_file_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(JOBS[name](spark, data_dir))
    con = duckdb_with_tables(data_dir)
    want = duckdb_rows(con, ORACLE_SQL[name])
    assert got == want, diff(got, want)
