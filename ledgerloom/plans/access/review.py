"""Daily review of members who are overdue for removal from a monitored access group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, format_string, lit

from ledgerloom.functions import (
    HtmlTable,
    age_days,
    escalation_tier,
    full_name,
    html_link,
    percent_encode,
    replace_literals,
)
from ledgerloom.operators import (
    burst_rows,
    framed,
    group_digest_html,
    join_parts,
    lookup_join,
    lookup_side,
    salted_join,
)
from ledgerloom.plans.access.roster import list_group_admins
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import Message, build_outbox
from ledgerloom.sources import list_entries, load_table

# Escalation messages sent to administrators after one, two, three and more than three days.
ACTIONS = (
    "Please ensure they have been removed within the next 24 hours.",
    "Please take action and remove them ASAP.",
    "This is the last call to remove them from the group.",
    "Remove them immediately and have justification prepared.",
)

_MEMBER_TABLE = HtmlTable(
    {
        "member_name": "Member",
        "manager_name": "Manager",
        "age_days": "No of Days",
        "action_text": "Action Required",
    }
)


def filter_overdue_members(
    members: DataFrame, groups: DataFrame, as_of: date, min_days: int = 1
) -> DataFrame:
    """Return members added to ``groups`` at least ``min_days`` calendar days ago, excluding service accounts."""
    human_members = members.filter("is_member = 'true' AND employee_type != 'Account'")
    overdue = human_members.filter(
        col("created_at") < lit(as_of - timedelta(days=min_days - 1))
    )
    return burst_rows(overdue, groups, "group_name")


def join_managers(employees: DataFrame, how: str = "inner") -> DataFrame:
    """Return ``employee_num``, ``member_name`` and ``manager_name``, by default only where the manager is known."""
    employee_names = employees.select(
        "employee_num", "supervisor_num", full_name().alias("member_name")
    )
    managers = employee_names.selectExpr(
        "employee_num AS supervisor_num", "member_name AS manager_name"
    )
    return salted_join(employee_names, managers, "supervisor_num", how).drop(
        "supervisor_num"
    )


def join_members(members: DataFrame, employees: DataFrame) -> DataFrame:
    """Add member and manager names, dropping members with no matching employee or manager record."""
    return members.join(join_managers(employees), "employee_num")


def attach_group_admins(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``group_admin``, which is null for a group without administrators."""
    return lookup_join(
        df, list_group_admins(roster).drop("admin_count"), "group_name", "left"
    )


def _build_overdue_report(
    spark: SparkSession,
    data_dir: str,
    members: DataFrame,
    run_date: date,
    groups: Sequence[str] | None,
) -> DataFrame:
    if groups is None:
        monitored_groups = list_entries(spark, data_dir, "access").selectExpr(
            "entry_name AS group_name"
        )
    else:
        monitored_groups = spark.createDataFrame(
            [(name,) for name in groups], "group_name string"
        )
    overdue = filter_overdue_members(
        members.filter("feed = 'intake'"), monitored_groups, run_date
    )
    age = age_days("created_at", run_date)
    enriched_df = join_members(overdue, load_table(spark, data_dir, "employees"))
    return enriched_df.withColumns(
        {"age_days": age, "action_text": escalation_tier(age, ACTIONS)}
    )


def access_review(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """List the overdue members of monitored groups, with their manager, group administrators and required action.

    ``groups`` defaults to the entries of the ``access`` list.
    """
    members = load_table(spark, data_dir, "group_members")
    report_df = attach_group_admins(
        _build_overdue_report(spark, data_dir, members, run_date, groups),
        members.filter("feed = 'roster'"),
    )
    return report_df.select(
        "group_name", "group_admin", "employee_num", *_MEMBER_TABLE.headings
    )


def _build_removal_request(settings: Settings) -> Message:
    group_link = html_link(
        "group_name", concat(lit(settings.group_link), percent_encode("group_name"))
    )
    header = format_string(
        "<html><body><h3>Please remove these members from %s</h3>", group_link
    )
    recipients = coalesce(
        replace_literals("group_admin", settings.mail_aliases),
        lit(settings.support_addr),
    )
    subject = concat(lit("Action Required: Remove Member(s) from "), "group_name")
    return Message(
        recipients,
        subject,
        framed(header, "html", "</body></html>"),
        content_type="text/html",
    )


def access_review_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    groups: Sequence[str] | None = None,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Queue an email asking each monitored group's administrators, or support if none, to remove overdue members."""
    members = load_table(spark, data_dir, "group_members")
    overdue = _build_overdue_report(spark, data_dir, members, run_date, groups).select(
        "group_name", *_MEMBER_TABLE.headings
    )
    sort_keys = ["age_days", "member_name", "manager_name"]
    html_parts = group_digest_html(
        overdue, ["group_name"], _MEMBER_TABLE, sort_keys, descending=["age_days"]
    )
    admins = lookup_side(list_group_admins(members.filter("feed = 'roster'")))

    messages = build_outbox(
        html_parts.join(admins, "group_name", "left"), _build_removal_request(settings)
    )
    Run.start(spark, "access_review_digest", out_dir, run_date).queue(
        messages, "group_name"
    )

    digests = join_parts(html_parts, ["group_name"], "html").join(
        admins, "group_name", "left"
    )
    return build_outbox(digests, _build_removal_request(settings)).selectExpr(
        "group_name",
        "line_count AS member_count",
        "to_addr",
        "subject",
        "html AS table_html",
        "body AS body_html",
    )
