"""Identify the leaders on the weekly distribution list, and those with missing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from ledgerloom.functions import replace_literals
from ledgerloom.operators import flag_presence
from ledgerloom.plans.timecards.cards import load_timecards
from ledgerloom.sources import load_table, named_entries

LIST_NAME = "timecard"
FILE_ORDER = ("source_file", "row_ord")


def not_generated_message() -> Column:
    """Build the support message for a ``leader`` without data."""
    return concat(lit("File not generated for "), "leader")


def summarize_leader_teams(teams: DataFrame) -> DataFrame:
    """Return each leader's ``team_count`` and the ``period_label`` of their first row, even if it is null."""
    first_label = F.min(struct(*FILE_ORDER, "period_label"))["period_label"]
    period_label = replace_literals(
        first_label, {"Week Ending - ": "Week Ending-"}
    ).alias("period_label")
    return teams.groupBy("leader").agg(period_label, count("*").alias("team_count"))


def get_listed_leaders(lists: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the distinct listed leaders with their period label and team count (null if they have no teams)."""
    leaders = (
        named_entries(lists, LIST_NAME)
        .selectExpr("list_name", "entry_name AS leader")
        .distinct()
    )
    return leaders.join(summarize_leader_teams(teams), "leader", "left")


def recipients_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listed leaders who lack teams or timecards and would get an empty report."""
    lists, teams = (
        load_table(spark, data_dir, name)
        for name in ("burst_lists", "subleader_export")
    )
    timecards = load_timecards(spark, data_dir).selectExpr("leader_l2 AS leader")
    entries = named_entries(lists, LIST_NAME).withColumn("leader", col("entry_name"))
    flagged_df = flag_presence(
        flag_presence(entries, teams, "leader", "has_teams"),
        timecards,
        "leader",
        "has_cards",
    )
    missing_df = flagged_df.filter("NOT (has_teams AND has_cards)")
    return missing_df.select(
        "entry_id",
        "entry_name",
        "has_teams",
        "has_cards",
        not_generated_message().alias("body"),
    )
