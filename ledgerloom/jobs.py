"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

from ledgerloom.plans.access import review as access
from ledgerloom.plans.access import roster
from ledgerloom.plans.counterparties import report as counterparties
from ledgerloom.plans.counterparties import screening
from ledgerloom.plans.expenses import analysis, intake, stores
from ledgerloom.plans.expenses import report as expenses
from ledgerloom.plans.feeds import audit, customs, general_ledger, replay, treasury
from ledgerloom.plans.ledger import categories, forecast, spend
from ledgerloom.plans.ledger import checks as ledger_checks
from ledgerloom.plans.ledger import report as ledger
from ledgerloom.plans.operations import (
    checks,
    delivery_run,
    export_loads,
    extracts,
    loading,
    report_pack,
    schedule,
)
from ledgerloom.plans.reconciliation import report as reconciliation
from ledgerloom.plans.reconciliation import review as close
from ledgerloom.plans.reconciliation import risk
from ledgerloom.plans.subscriptions import delivery
from ledgerloom.plans.timecards import (
    burst,
    cards,
    labor,
    leaders,
    mail,
    organisation,
    pages,
)
from ledgerloom.streaming import arrivals, totals

_JOBS = (
    expenses.expense_detail_report,
    expenses.expense_summary_report,
    expenses.expense_report_notice,
    intake.expense_rowset_ingest,
    intake.expense_page_audit,
    intake.expense_layout_drift,
    stores.expense_period_replace,
    stores.expense_line_upsert,
    analysis.expense_window_backfill,
    analysis.expense_amount_percentiles,
    analysis.expense_anomaly_scores,
    reconciliation.reconciliation_report,
    reconciliation.reconciliation_history,
    close.reconciliation_close_scorecard,
    close.reconciliation_balance_movement,
    close.reconciliation_reviewer_digest,
    close.reconciliation_control_exceptions,
    risk.reconciliation_late_risk,
    ledger.sales_ledger_report,
    ledger.ledger_merged_report,
    ledger.ledger_workbook_burst,
    ledger.report_column_widths,
    ledger_checks.ledger_pivot_check,
    ledger_checks.ledger_duplicate_invoices,
    ledger_checks.ledger_late_postings,
    spend.ledger_spend_rollup,
    spend.ledger_owner_top_vendors,
    spend.ledger_distinct_counts,
    forecast.payables_forecast,
    categories.ledger_category_model,
    access.access_review,
    access.access_review_digest,
    roster.group_admin_lists,
    roster.group_roster_merge,
    counterparties.new_company_report,
    counterparties.new_contract_report,
    counterparties.new_party_report,
    counterparties.counterparty_workbook,
    counterparties.counterparty_report_notice,
    screening.counterparty_vendor_spend,
    screening.counterparty_networks,
    screening.counterparty_fuzzy_match,
    cards.export_csv_ingest,
    burst.timecard_burst,
    pages.timecard_page_plan,
    mail.timecard_mail_burst,
    leaders.recipients_without_data,
    labor.timecard_labor_summary,
    labor.timecard_missing_digest,
    labor.timecard_exceptions,
    organisation.management_chain,
    organisation.org_hours_rollup,
    delivery.subscription_export_matrix,
    delivery.subscription_outbox,
    customs.customs_format_lookup,
    customs.customs_feed,
    customs.customs_archive,
    customs.customs_processed_digest,
    customs.customs_file_status,
    general_ledger.general_ledger_feed,
    general_ledger.general_ledger_rejects,
    general_ledger.general_ledger_coverage,
    treasury.treasury_feed,
    treasury.treasury_flow_upsert,
    treasury.treasury_cash_position,
    replay.failed_file_replay,
    replay.treasury_archive,
    audit.feed_ingest_audit,
    checks.export_trailer_check,
    checks.burst_name_collisions,
    checks.burst_list_audit,
    schedule.daily_report_schedule,
    report_pack.styled_workbook_export,
    delivery_run.report_delivery_run,
    export_loads.ledger_export_load,
    export_loads.reconciliation_export_load,
    export_loads.timecard_export_load,
    totals.expense_summary_stream,
    totals.reconciliation_pivot_stream,
    totals.timecard_hours_stream,
    totals.new_counterparty_stream,
    arrivals.customs_archive_stream,
    arrivals.bundle_completion_stream,
)

_LOADERS = (
    loading.burst_lists_load,
    loading.dashboards_load,
    extracts.warehouse_extract,
)

# Jobs read from a data directory; loaders populate its tables from files or from the warehouse.
JOBS = {job.__name__: job for job in _JOBS}
LOADERS = {loader.__name__: loader for loader in _LOADERS}
