"""Maintain and report on the membership roster of access groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, lit

from ledgerloom.functions import concat_text
from ledgerloom.plans.run import Run
from ledgerloom.sinks import read_table, replace_table
from ledgerloom.sources import load_table

_MEMBERSHIP_KEY = ["group_name", "employee_num"]


def list_group_admins(roster: DataFrame, sep: str = ";") -> DataFrame:
    """Return ``group_admin`` (sorted email addresses) and ``admin_count`` for each group with administrators.

    Duplicate addresses are kept in the output, but are pre-aggregated into counts for the shuffle.
    """
    address = concat_text("user_id", lit("@"), "email_domain").alias("address")
    address_counts = (
        roster.filter("is_admin = 'true' AND group_name IS NOT NULL")
        .groupBy("group_name", address)
        .count()
    )
    sorted_counts_sql = "sort_array(collect_list(struct(address, count)))"
    addresses_sql = f"flatten(transform({sorted_counts_sql}, admin -> array_repeat(admin.address, int(admin.count))))"
    return address_counts.groupBy("group_name").agg(
        array_join(expr(addresses_sql), sep).alias("group_admin"),
        F.sum("count").alias("admin_count"),
    )


def group_admin_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group's administrators and member count, including groups with no administrator."""
    memberships = load_table(spark, data_dir, "group_members").filter(
        "group_name IS NOT NULL"
    )
    member_count = expr(
        "count(DISTINCT if(feed = 'roster' AND is_member = 'true', employee_num, NULL)) AS member_count"
    )
    groups = memberships.groupBy("group_name").agg(member_count)
    joined_df = groups.join(
        list_group_admins(memberships.filter("feed = 'roster'")), "group_name", "left"
    )
    return joined_df.selectExpr(
        "group_name",
        "group_admin",
        "coalesce(admin_count, 0) AS admin_count",
        "member_count",
    )


def merge_roster(roster: DataFrame, intake: DataFrame) -> DataFrame:
    """Apply the latest intake record per group and employee. On a timestamp tie, a removal overrides an addition."""
    latest_change = expr(
        "max(struct(created_at, is_member = 'false' AS leaves)) AS change"
    )
    changes = (
        intake.filter("is_member IN ('true', 'false')")
        .groupBy(_MEMBERSHIP_KEY)
        .agg(latest_change)
    )
    active_members = roster.join(changes, _MEMBERSHIP_KEY, "full").filter(
        "change.leaves IS NOT TRUE"
    )
    # For idempotency, replaying the record that added a member doesn't mark them as confirmed.
    change_kind_sql = """CASE WHEN change IS NULL THEN 'unchanged'
        WHEN change_kind IS NULL OR change_kind = 'added' AND member_since <=> change.created_at THEN 'added'
        ELSE 'confirmed' END AS change_kind"""
    member_since_sql = (
        "if(change_kind IS NULL, change.created_at, member_since) AS member_since"
    )
    return active_members.selectExpr(
        *_MEMBERSHIP_KEY, member_since_sql, change_kind_sql
    )


def group_roster_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge intake records into the stored roster: insert new members, confirm existing ones and delete removed ones.

    The first run initializes the table from the ``roster`` feed. The table stays readable during a merge,
    and the merge is idempotent.
    """
    path = Run.start(spark, "group_roster_merge", out_dir).path("roster")
    memberships = load_table(spark, data_dir, "group_members").filter(
        "group_name IS NOT NULL AND employee_num IS NOT NULL"
    )
    roster = read_table(spark, path)
    if roster is None:
        grouped_members = memberships.filter(
            "feed = 'roster' AND is_member = 'true'"
        ).groupBy(_MEMBERSHIP_KEY)
        initial_roster = grouped_members.agg(
            F.min("created_at").alias("member_since"),
            lit("unchanged").alias("change_kind"),
        )
        roster = replace_table(initial_roster, path)
    return replace_table(
        merge_roster(roster, memberships.filter("feed = 'intake'")), path
    )
