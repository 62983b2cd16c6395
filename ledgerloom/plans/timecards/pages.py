"""Plan the pages of each leader's weekly summary, for a renderer to export and merge in order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from ledgerloom.functions import view_url
from ledgerloom.operators import (
    POSITION,
    append_pages,
    number_rows,
    salted_join,
    with_boards,
)
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards.leaders import (
    FILE_ORDER,
    LIST_NAME,
    get_listed_leaders,
    not_generated_message,
)
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import build_outbox, delivery_failure
from ledgerloom.sources import list_dashboards, load_table
from ledgerloom.storage import materialize

VIEWS_PATH = "/views/Hours/"
TEAM_DASHBOARD = "TeamDetail"


def build_page_plan(leaders: DataFrame, teams: DataFrame) -> DataFrame:
    """Number each leader's pages: the first dashboard in ``boards``, one page per team in file order, then the rest."""
    dashboard_pages = leaders.select(
        "*", posexplode("boards").alias("index", "dashboard")
    ).withColumns(
        {
            "page_no": expr("index + 1 + if(index > 0, team_count, 0)"),
            "url": view_url(
                VIEWS_PATH, "dashboard", {"L2": "leader"}, "simple", ".pdf"
            ),
        }
    )
    numbered_teams = number_rows(
        teams.select("leader", "sub_leader", *FILE_ORDER), FILE_ORDER, by=["leader"]
    )
    team_pages = salted_join(numbered_teams, leaders, "leader").withColumns(
        {
            "page_no": expr(f"{POSITION} + least(size(boards), 1)"),
            "dashboard": lit(TEAM_DASHBOARD),
            "url": view_url(
                VIEWS_PATH,
                lit(TEAM_DASHBOARD),
                {"L2": "leader", "L3": "sub_leader"},
                "simple",
                ".pdf",
            ),
        }
    )
    pages = append_pages(dashboard_pages, team_pages)
    return pages.selectExpr(
        "leader",
        "CAST(page_no AS INT)",
        "dashboard",
        "sub_leader",
        "period_label",
        "url",
    )


def timecard_page_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the page plan for each leader's weekly summary, and report leaders without teams to support."""
    run = Run.start(spark, "timecard_page_plan", out_dir, run_date)
    lists, teams = (
        load_table(spark, data_dir, name)
        for name in ("burst_lists", "subleader_export")
    )
    dashboards = list_dashboards(spark, data_dir, LIST_NAME)
    leaders = materialize(
        with_boards(get_listed_leaders(lists, teams), dashboards), "leaders"
    )
    failure_message = delivery_failure(
        "leader", not_generated_message(), settings.support_addr
    )
    run.queue(
        build_outbox(leaders.filter("team_count IS NULL"), failure_message), "leader"
    )
    return run.store(build_page_plan(leaders.filter("team_count > 0"), teams), "pages")
