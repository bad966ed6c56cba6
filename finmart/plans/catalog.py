"""All jobs by name, for the command-line runner."""

from __future__ import annotations

from . import analytics, cleaned, companies, lasting, monitoring, pipeline, streams

JOBS = {
    "kpi_mart": cleaned.kpi_mart_job,
    "kpi_mart_history": cleaned.kpi_mart_history_job,
    "clean_ratios": cleaned.clean_ratios_job,
    "clean_ratios_history": cleaned.clean_ratios_history_job,
    "clean_companies": cleaned.clean_companies_job,
    "clean_companies_history": cleaned.clean_companies_history_job,
    "margin_kpis": cleaned.margin_kpis_job,
    "solvency_kpis": cleaned.solvency_kpis_job,
    "liquidity_kpis": cleaned.liquidity_kpis_job,
    "working_capital_kpis": cleaned.working_capital_kpis_job,
    "risk_score": cleaned.risk_score_job,
    "growth_rates": cleaned.growth_rates_job,
    "legal_form_labels": cleaned.legal_form_labels_job,
    "sector_labels": cleaned.sector_labels_job,
    "register_recodes": cleaned.register_recodes_job,
    "risk_class_by_sector": analytics.risk_class_by_sector_job,
    "alert_rates_by_company_size": analytics.alert_rates_by_company_size_job,
    "solvency_zone_by_year": analytics.solvency_zone_by_year_job,
    "sector_year_rollup": analytics.sector_year_rollup_job,
    "top_growth_by_sector_year": analytics.top_growth_by_sector_year_job,
    "company_latest_kpis": analytics.company_latest_kpis_job,
    "deteriorating_companies": analytics.deteriorating_companies_job,
    "persistent_high_risk": analytics.persistent_high_risk_job,
    "risk_transition_matrix": analytics.risk_transition_matrix_job,
    "risk_class_steady_state": analytics.risk_class_steady_state_job,
    "margin_peer_rank": analytics.margin_peer_rank_job,
    "ceased_companies_recent_filings": analytics.ceased_companies_recent_filings_job,
    "cash_cycle_by_sector": analytics.cash_cycle_by_sector_job,
    "approx_margin_quartiles_by_sector": analytics.approx_margin_quartiles_by_sector_job,
    "approx_distinct_companies_by_sector": analytics.approx_distinct_companies_by_sector_job,
    "approx_growth_median_by_sector_year": analytics.approx_growth_median_by_sector_year_job,
    "kpi_peer_clusters": analytics.kpi_peer_clusters_job,
    "next_filing_loss_model": analytics.next_filing_loss_model_job,
    "sector_kpi_benchmarks": analytics.sector_kpi_benchmarks_job,
    "list_versions": monitoring.list_versions_job,
    "resolve_version": monitoring.resolve_version_job,
    "version_history": monitoring.version_history_job,
    "version_coverage": monitoring.version_coverage_job,
    "version_changes": monitoring.version_changes_job,
    "register_version_changes": monitoring.register_version_changes_job,
    "register_churn": monitoring.register_churn_job,
    "table_row_counts": monitoring.table_row_counts_job,
    "unstamped_rows_report": monitoring.unstamped_rows_report_job,
    "duplicate_filing_keys": monitoring.duplicate_filing_keys_job,
    "repeated_load_rows": monitoring.repeated_load_rows_job,
    "orphan_filings": monitoring.orphan_filings_job,
    "unmatched_activity_codes": monitoring.unmatched_activity_codes_job,
    "unrecognised_register_codes": monitoring.unrecognised_register_codes_job,
    "siren_format_issues": monitoring.siren_format_issues_job,
    "mart_exclusion_counts": monitoring.mart_exclusion_counts_job,
    "scan_landing": monitoring.scan_landing_job,
    "parse_landing_paths": monitoring.parse_landing_paths_job,
    "malformed_landing_paths": monitoring.malformed_landing_paths_job,
    "list_batches": monitoring.list_batches_job,
    "latest_batch": monitoring.latest_batch_job,
    "latest_batch_on_date": monitoring.latest_batch_on_date_job,
    "batch_files": monitoring.batch_files_job,
    "recent_batches": monitoring.recent_batches_job,
    "count_files_by_source": monitoring.count_files_by_source_job,
    "late_landed_files": monitoring.late_landed_files_job,
    "incomplete_ratio_rows": pipeline.incomplete_ratio_rows_job,
    "incomplete_company_rows": pipeline.incomplete_company_rows_job,
    "load_latest_batch": pipeline.load_latest_batch_job,
    "load_batch_on_date": pipeline.load_batch_on_date_job,
    "load_named_batch": pipeline.load_named_batch_job,
    "rerun_load_after_stop": pipeline.rerun_load_after_stop_job,
    "stamp_unstamped_history": pipeline.stamp_unstamped_history_job,
    "land_snapshot": pipeline.land_snapshot_job,
    "refresh_mart": pipeline.refresh_mart_job,
    "publish_views": pipeline.publish_views_job,
    "materialize_clean_tables": pipeline.materialize_clean_tables_job,
    "materialize_kpi_mart": pipeline.materialize_kpi_mart_job,
    "keep_columns_export": pipeline.keep_columns_export_job,
    "upsert_current_companies": pipeline.upsert_current_companies_job,
    "upsert_current_filings": pipeline.upsert_current_filings_job,
    "company_history_scd2": pipeline.company_history_scd2_job,
    "stream_load_landed_ratios": streams.stream_load_landed_ratios_job,
    "stream_load_landed_register": streams.stream_load_landed_register_job,
    "stream_validate_landed_ratios": streams.stream_validate_landed_ratios_job,
    "landing_arrivals_stream": streams.landing_arrivals_stream_job,
    "stream_refresh_mart": streams.stream_refresh_mart_job,
    "load_pending_batches": lasting.load_pending_batches_job,
    "load_widened_ratios": lasting.load_widened_ratios_job,
    "publish_mart_archive": lasting.publish_mart_archive_job,
    "stored_versions": lasting.stored_versions_job,
    "release_versions": lasting.release_versions_job,
    "prune_history": lasting.prune_history_job,
    "withhold_names": lasting.withhold_names_job,
    "update_mart_after_load": lasting.update_mart_after_load_job,
    "stream_risk_alerts": streams.stream_risk_alerts_job,
    "repair_company_ids": companies.repair_company_ids_job,
    "company_dossiers": companies.company_dossiers_job,
    "risk_score_backtest": companies.risk_score_backtest_job,
}
