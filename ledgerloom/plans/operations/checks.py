"""Data quality checks to run before report delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    when,
)

from ledgerloom.functions import (
    MONEY_TOTAL,
    alpha_slug,
    fully_matches,
    money_sum_if,
    try_amount,
)
from ledgerloom.operators import broken_rules, flag_presence, lookup_join, trailer_rows
from ledgerloom.plans.ledger import journal
from ledgerloom.plans.subscriptions.delivery import load_subscribed_views
from ledgerloom.plans.timecards import cards
from ledgerloom.sources import list_entries, load_table

# The value in a total row's dimension columns.
_TOTAL_MARKER = "All"

_OPTIONAL_EMAIL_PATTERN = r" *+(?:[^@\s,]++@[^@\s,.]++(?:\.[^@\s,.]++)++)? *+"


def check_trailers(
    export: DataFrame, trailer_length: int, marker_column: str, measures: Sequence[str]
) -> DataFrame:
    """Compare the sum of the body rows with the trailer's control total, per file and measure."""
    amount = try_amount("measure_value").alias("amount")
    is_total = col(marker_column).eqNullSafe(_TOTAL_MARKER).alias("is_total")
    amounts_df = export.select(
        "source_file", "row_ord", "measure_name", amount, is_total
    )
    measure_filters = [col("measure_name") == name for name in measures]
    sums = array(*(money_sum_if(condition, "amount") for condition in measure_filters))
    total_row_ord = expr("if(is_total, row_ord, NULL)")
    control_totals = array(
        *(
            max_by("amount", when(condition, total_row_ord))
            for condition in measure_filters
        )
    )

    # Compute the body total as the file total minus the trailer total to avoid a row-level join.
    file_totals = amounts_df.groupBy("source_file").agg(sums.alias("file_sums"))
    trailers = trailer_rows(amounts_df, trailer_length).groupBy("source_file")
    trailers = trailers.agg(
        sums.alias("trailer_sums"),
        control_totals.alias("stated"),
        expr("int(count_if(NOT is_total)) AS lost_rows"),
    )
    exploded_measures = posexplode(lit(list(measures))).alias("i", "measure_name")
    measure_totals = file_totals.join(trailers, "source_file").select(
        "*", exploded_measures
    )
    return measure_totals.selectExpr(
        "source_file",
        "measure_name",
        f"CAST(file_sums[i] - trailer_sums[i] AS {MONEY_TOTAL}) AS body_total",
        "stated[i] AS stated_total",
        "lost_rows",
    ).selectExpr(
        "*",
        "CASE WHEN stated_total IS NULL THEN 'no_total' WHEN stated_total = body_total THEN 'match' "
        "ELSE 'mismatch' END AS outcome",
    )


def export_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against its control totals and count the data rows that dropping its trailer would lose."""
    ledger_df = load_table(spark, data_dir, "ledger_export")
    hours_df = load_table(spark, data_dir, "timecard_export").withColumn(
        "measure_name", lit("Hours")
    )
    ledger_check = check_trailers(
        ledger_df,
        journal.TRAILER_ROWS,
        "union_source",
        [m.name for m in journal.MEASURES],
    )
    hours_check = check_trailers(hours_df, cards.TRAILER_ROWS, "leader_l1", ["Hours"])
    return ledger_check.selectExpr("'ledger' AS export_name", "*").union(
        hours_check.selectExpr("'timecard'", "*")
    )


def burst_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients and views whose letters-only file name slugs collide, which could misdirect a report."""
    leaders = list_entries(spark, data_dir, "timecard").withColumn(
        "slug", alpha_slug("entry_name")
    )
    names = (
        leaders.union(load_subscribed_views(spark, data_dir))
        .groupBy("list_name", "slug", "entry_name")
        .count()
    )
    slugs = names.groupBy("list_name", "slug").agg(
        sort_array(collect_list("entry_name")).alias("entry_names"),
        F.sum("count").alias("entry_count"),
    )
    return slugs.filter("size(entry_names) > 1")


def _has_no_recipients(address_column: str) -> Column:
    return isnull(address_column) | fully_matches(address_column, r"[\s;]*+")


def burst_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``problem`` in the manually maintained lists that would block an email or a review."""
    entries = load_table(spark, data_dir, "burst_lists")
    named_entries = entries.filter("entry_name IS NOT NULL")
    first_ids = named_entries.groupBy("list_name", "entry_name").agg(
        F.min("entry_id").alias("first_entry")
    )
    groups = load_table(spark, data_dir, "group_members").selectExpr(
        "group_name AS entry_name"
    )
    with_first_id = lookup_join(entries, first_ids, ["list_name", "entry_name"], "left")
    flagged_df = flag_presence(with_first_id, groups, "entry_name", "is_group")
    addresses = split(concat_ws(";", "to_addr", "cc_addr", "wednesday_addr"), ";")
    rules = {
        "no name": "entry_name IS NULL",
        "repeated name": "entry_id > first_entry",
        "unknown group": "list_name = 'access' AND entry_name IS NOT NULL AND NOT is_group",
        "no recipient": expr("list_name != 'access'") & _has_no_recipients("to_addr"),
        "no Wednesday recipient": expr("list_name = 'subscription'")
        & _has_no_recipients("wednesday_addr"),
        "malformed address": exists(
            addresses, lambda address: ~fully_matches(address, _OPTIONAL_EMAIL_PATTERN)
        ),
    }
    return broken_rules(flagged_df, rules).select(
        "entry_id", "list_name", "entry_name", "problem"
    )
