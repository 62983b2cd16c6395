"""Reusable DataFrame transformations that are independent of any specific report."""

from ledgerloom.operators.bursting import (
    burst_matrix,
    burst_rows,
    complete_bundles,
    flag_collisions,
    flag_presence,
    recipients_without_data,
    with_boards,
)
from ledgerloom.operators.digests import (
    digest_parts,
    framed,
    group_digest_html,
    join_parts,
)
from ledgerloom.operators.filters import (
    broken_rules,
    drop_blank_rows,
    drop_copies,
    filter_by_params,
    filter_date_range,
    in_date_range,
)
from ledgerloom.operators.gates import (
    first_fridays,
    month_close_days,
    select_due_fiscal_year,
    select_due_month,
)
from ledgerloom.operators.hierarchy import subtree_totals, trace_chains
from ledgerloom.operators.joins import (
    append_pages,
    lookup_join,
    lookup_side,
    salted_join,
)
from ledgerloom.operators.layout import (
    DASH,
    LayoutError,
    coerce_date_columns,
    fill_dashes,
    fill_sentinels,
    rename_columns,
    require_columns,
    select_layout,
)
from ledgerloom.operators.networks import connected_components
from ledgerloom.operators.ordering import (
    POSITION,
    ROW_ORDER,
    first_row,
    latest_per_key,
    number_rows,
    running_total,
    sort_report,
    with_positions,
    with_ranks,
)
from ledgerloom.operators.pivot import Measure, pivot_measures
from ledgerloom.operators.similarity import similar_keys
from ledgerloom.operators.summaries import (
    area_under_roc,
    longest_values,
    profile_widths,
    summarize,
)
from ledgerloom.operators.trailers import drop_trailer_rows, trailer_rows

__all__ = [
    "DASH",
    "POSITION",
    "ROW_ORDER",
    "LayoutError",
    "Measure",
    "append_pages",
    "area_under_roc",
    "broken_rules",
    "burst_matrix",
    "burst_rows",
    "coerce_date_columns",
    "complete_bundles",
    "connected_components",
    "digest_parts",
    "drop_blank_rows",
    "drop_copies",
    "drop_trailer_rows",
    "fill_dashes",
    "fill_sentinels",
    "filter_by_params",
    "filter_date_range",
    "first_fridays",
    "first_row",
    "flag_collisions",
    "flag_presence",
    "framed",
    "group_digest_html",
    "in_date_range",
    "join_parts",
    "latest_per_key",
    "longest_values",
    "lookup_join",
    "lookup_side",
    "month_close_days",
    "number_rows",
    "pivot_measures",
    "profile_widths",
    "recipients_without_data",
    "rename_columns",
    "require_columns",
    "salted_join",
    "select_due_fiscal_year",
    "select_due_month",
    "running_total",
    "select_layout",
    "similar_keys",
    "sort_report",
    "subtree_totals",
    "summarize",
    "trace_chains",
    "trailer_rows",
    "with_boards",
    "with_positions",
    "with_ranks",
]
