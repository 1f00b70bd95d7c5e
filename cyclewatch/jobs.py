"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cyclewatch.models import (
    expected_amount,
    false_positives,
    forecast,
    outliers,
    root_causes,
    shapes,
)
from cyclewatch.plans import (
    audit,
    dashboard,
    detail,
    detection,
    exports,
    history,
    intake,
    maintenance,
    publishing,
    quality,
    redelivery,
    reports,
    review,
    sketches,
    trends,
    tuning,
    workbook_reports,
    workbooks,
)
from cyclewatch.streaming import billing, workflow

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        workbook_reports.workbooks_to_reports,
        workbooks.workbook_structure_check,
        workbooks.read_workbook_rows,
        workbooks.extract_workbooks,
        workbooks.load_description_lists,
        workbooks.audit_workbooks,
        intake.cycle_from_filename,
        intake.clean_amounts,
        intake.unresolved_codes,
        intake.code_variants,
        audit.audit_latest_cycle,
        audit.audit_all_cycles,
        audit.full_audit_run,
        audit.next_month_audit,
        audit.load_with_settings,
        audit.resume_unfinished_cycles,
        redelivery.redelivery_changes,
        redelivery.cycle_upsert,
        redelivery.relink_redelivered_cases,
        reports.anomaly_report,
        reports.anomaly_report_workbooks,
        reports.business_rule_audit,
        exports.export_cycle_data,
        exports.export_cycle_workbooks,
        exports.export_recent_records,
        exports.processing_history,
        maintenance.warehouse_setup,
        maintenance.code_master_merge,
        maintenance.cycle_stats_refresh,
        maintenance.code_usage,
        maintenance.purge_cycles,
        maintenance.compact_table,
        detection.ladder_features,
        detection.ladder_from_monthly,
        detection.configured_statistical_flags,
        detection.configured_business_flags,
        detection.anomaly_details,
        detection.alarm_bands,
        detection.iterative_zscore_outliers,
        tuning.rule_agreement,
        tuning.threshold_sweep,
        tuning.rule_precision,
        history.warehouse_overview,
        history.run_sql,
        history.cycle_summary,
        history.monthly_cycle_summary,
        history.code_history,
        history.code_catalog,
        history.first_appearances,
        history.recent_anomalies,
        history.sample_cycles,
        dashboard.dashboard_kpis,
        dashboard.anomaly_counts,
        dashboard.anomalies_by_bill_type,
        dashboard.top_anomaly_codes,
        dashboard.recent_cycles,
        dashboard.monthly_totals,
        dashboard.monthly_pivot,
        dashboard.month_options,
        detail.anomaly_feed,
        detail.detail_table,
        detail.detail_display,
        detail.filtered_page,
        detail.page_summary,
        publishing.dashboard_rebuild,
        publishing.dashboard_snapshot,
        publishing.publish_dashboard_figures,
        review.anomaly_case_merge,
        review.notes_intake,
        review.research_file,
        review.review_backlog,
        review.review_flow,
        trends.trend_mom,
        trends.trend_yoy,
        trends.trend_by_cycle,
        trends.management_rollup,
        trends.top_movers,
        trends.recurring_issues,
        trends.emerging_issues,
        quality.dq_required_values,
        quality.dq_duplicate_keys,
        quality.dq_orphans,
        quality.dq_link_mismatches,
        quality.dq_domains,
        quality.history_restatements,
        quality.grand_total_reconciliation,
        quality.duplicate_loads,
        quality.missing_cycles,
        quality.missed_deliveries,
        sketches.approx_distinct_codes,
        sketches.approx_deviation_quantiles,
        sketches.approx_frequent_codes,
        billing.stream_workbook_audit,
        billing.stream_business_alerts,
        billing.stream_cycle_statistics,
        billing.stream_monthly_totals,
        billing.stream_new_codes,
        workflow.stream_note_threads,
        workflow.stream_first_response,
        workflow.stream_run_monitor,
        expected_amount.expected_amount_model,
        forecast.next_month_forecast,
        false_positives.false_positive_model,
        shapes.ladder_shape_clusters,
        outliers.learned_outlier_scores,
        root_causes.note_root_causes,
    )
}
