"""Registry of all jobs by name. A job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from twinledger.models.difference_reason import difference_reason_model
from twinledger.models.difference_risk import difference_risk_model
from twinledger.models.job_runtime import job_runtime_model
from twinledger.plans.balance.analysis import (
    approx_difference_quantiles,
    balance_daily_trend,
    difference_patterns,
    top_difference_agents,
)
from twinledger.plans.balance.completeness import (
    approx_document_coverage,
    duplicate_documents,
    input_file_outcomes,
    ticket_totals_reconcile,
)
from twinledger.plans.balance.reloads import ticket_reload_upsert
from twinledger.plans.balance.report import balance_report, ticket_measure_diffs
from twinledger.plans.balance.tickets import ticket_pairs, unpaired_tickets
from twinledger.plans.billing.breaks import (
    billing_break_clusters,
    billing_break_drilldown,
    billing_break_streaks,
    billing_cross_foot,
    billing_diff_rollup,
)
from twinledger.plans.billing.periods import bill_period_grid
from twinledger.plans.billing.reports import (
    agent_summary_diff,
    air_statistics_diff,
    airline_summary_diff,
    remit_summary_diff,
    settle_detail_diff,
    settle_summary_diff,
)
from twinledger.plans.billing.run import billing_run
from twinledger.plans.csi.differences import (
    csi_align_records,
    csi_extra_records,
    csi_field_diffs,
    csi_missing_payments,
)
from twinledger.plans.csi.payments import csi_batch_totals, csi_payments
from twinledger.plans.csi.report import csi_diff_report
from twinledger.plans.csi.sections import (
    csi_cap_sections,
    csi_decode_fields,
    csi_dish_sections,
    csi_file_identity,
)
from twinledger.plans.csi.single_scan import csi_single_scan_parity
from twinledger.plans.files.catalog import (
    missing_files,
    pair_with_baseline,
    select_csi_outputs,
    select_hot_outputs,
)
from twinledger.plans.files.layout_tables import layout_fields, layout_validation
from twinledger.plans.files.quarantine import reject_records
from twinledger.plans.hot.alignment import (
    hot_align_keyed,
    hot_align_minimal,
    hot_align_sequential,
)
from twinledger.plans.hot.differences import (
    hot_airline_attribution,
    hot_extra_records,
    hot_field_diffs,
    hot_missing_sections,
)
from twinledger.plans.hot.drift import trial_layout_drift
from twinledger.plans.hot.extents import layout_drift_inference
from twinledger.plans.hot.integrity import (
    hot_control_totals,
    hot_file_integrity,
    renamed_file_candidates,
)
from twinledger.plans.hot.proposals import layout_change_impact
from twinledger.plans.hot.replays import replay_difference_delta
from twinledger.plans.hot.report import hot_diff_report
from twinledger.plans.hot.sections import (
    hot_section_index,
    hot_section_matches,
    hot_sections,
)
from twinledger.plans.hot.signoff import (
    baseline_promotion,
    hot_difference_summary,
    known_difference_candidates,
    review_sample,
)
from twinledger.plans.hot.ticket_checks import (
    card_payments_hot_vs_csi,
    document_families,
    hot_cancellation_changes,
    hot_moved_tickets,
    hot_vs_ticket_table,
)
from twinledger.plans.hot.tickets import hot_decode_fields, hot_ticket_table
from twinledger.plans.operations.daily_run import daily_regression_run
from twinledger.plans.operations.job_feed import job_status_merge
from twinledger.plans.operations.patches import (
    restore_and_patch_funds,
    statistics_schema_patch,
)
from twinledger.plans.operations.release import daily_job_release
from twinledger.plans.operations.status import (
    inputfile_status,
    job_status,
    netfare_status,
    readiness_gate,
)
from twinledger.streaming.comparisons import (
    stream_hot_file_results,
    stream_settlement_totals,
    stream_ticket_differences,
)
from twinledger.streaming.monitors import (
    stream_inputfile_status,
    stream_job_gate,
    stream_overdue_jobs,
)
from twinledger.streaming.timeouts import stream_stage_timeouts

JOBS_BY_CATEGORY = {
    "files": (
        missing_files,
        pair_with_baseline,
        select_csi_outputs,
        select_hot_outputs,
        layout_fields,
        layout_validation,
        reject_records,
    ),
    "hot": (
        hot_align_keyed,
        hot_align_minimal,
        hot_align_sequential,
        hot_airline_attribution,
        hot_extra_records,
        hot_field_diffs,
        hot_missing_sections,
        layout_drift_inference,
        trial_layout_drift,
        replay_difference_delta,
        hot_control_totals,
        hot_file_integrity,
        renamed_file_candidates,
        hot_diff_report,
        hot_section_index,
        hot_section_matches,
        hot_sections,
        baseline_promotion,
        hot_difference_summary,
        known_difference_candidates,
        layout_change_impact,
        review_sample,
        card_payments_hot_vs_csi,
        document_families,
        hot_cancellation_changes,
        hot_moved_tickets,
        hot_vs_ticket_table,
        hot_decode_fields,
        hot_ticket_table,
    ),
    "csi": (
        csi_align_records,
        csi_extra_records,
        csi_field_diffs,
        csi_missing_payments,
        csi_batch_totals,
        csi_payments,
        csi_diff_report,
        csi_cap_sections,
        csi_decode_fields,
        csi_dish_sections,
        csi_file_identity,
        csi_single_scan_parity,
    ),
    "billing": (
        billing_break_clusters,
        billing_break_drilldown,
        billing_break_streaks,
        billing_cross_foot,
        billing_diff_rollup,
        bill_period_grid,
        agent_summary_diff,
        air_statistics_diff,
        airline_summary_diff,
        remit_summary_diff,
        settle_detail_diff,
        settle_summary_diff,
        billing_run,
    ),
    "balance": (
        approx_difference_quantiles,
        balance_daily_trend,
        difference_patterns,
        top_difference_agents,
        approx_document_coverage,
        duplicate_documents,
        input_file_outcomes,
        ticket_totals_reconcile,
        ticket_reload_upsert,
        balance_report,
        ticket_measure_diffs,
        ticket_pairs,
        unpaired_tickets,
    ),
    "operations": (
        daily_regression_run,
        job_status_merge,
        restore_and_patch_funds,
        statistics_schema_patch,
        daily_job_release,
        inputfile_status,
        job_status,
        netfare_status,
        readiness_gate,
    ),
    "streaming": (
        stream_hot_file_results,
        stream_settlement_totals,
        stream_ticket_differences,
        stream_inputfile_status,
        stream_job_gate,
        stream_overdue_jobs,
        stream_stage_timeouts,
    ),
    "models": (
        difference_reason_model,
        difference_risk_model,
        job_runtime_model,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
