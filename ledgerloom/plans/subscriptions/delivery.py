"""List the images each subscribed view requires, and queue its email once they all exist."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    posexplode_outer,
    when,
    zip_with,
)

from ledgerloom.functions import (
    alpha_slug,
    html_image_link,
    html_link,
    percent_encode,
    route_by_weekday,
    view_url,
)
from ledgerloom.operators import (
    append_pages,
    burst_matrix,
    complete_bundles,
    flag_collisions,
    lookup_join,
    with_boards,
)
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import Message, build_outbox, delivery_failure
from ledgerloom.sources import list_dashboards, list_entries, open_drive
from ledgerloom.storage import materialize

LIST_NAME = "subscription"
RENDERED_FOLDER = "subscription_out"
VIEWS_PATH = "/views/Staff/"
RUN_DATES = (date(2024, 11, 27), date(2024, 11, 28))


def load_subscribed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscription entries and add ``slug``: the letters of the URL-encoded name, so ``A/B`` gives ``AFB``."""
    return list_entries(spark, data_dir, LIST_NAME).withColumn(
        "slug", alpha_slug(percent_encode("entry_name"))
    )


def build_image_name(dashboard: Column | str = "dashboard") -> Column:
    """Build the file name of a rendered image from the row's ``slug`` and the dashboard."""
    return concat("slug", lit("_"), dashboard, lit(".png"))


def subscription_export_matrix(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """List every image to export, with its URL and file name, and report file name collisions between views."""
    run = Run.start(spark, "subscription_export_matrix", out_dir, run_date)
    images = burst_matrix(
        load_subscribed_views(spark, data_dir),
        list_dashboards(spark, data_dir, LIST_NAME),
    ).select(
        "entry_id",
        "dashboard_id",
        col("entry_name").alias("view_name"),
        "dashboard",
        view_url(
            VIEWS_PATH, "dashboard", {"View": "entry_name"}, extension=".png"
        ).alias("url"),
        build_image_name().alias("file_name"),
    )
    matrix = run.store(images, "matrix")
    run.store(
        flag_collisions(matrix, "view_name", "file_name")
        .filter("collides")
        .drop("collides"),
        "collisions",
    )
    return matrix


def with_subscription_status(
    views: DataFrame, dashboards: DataFrame, rendered_files: DataFrame
) -> DataFrame:
    """Add each view's ``boards``, ``needed_files``, first ``missing_file`` and ``outcome``."""
    views = with_boards(flag_collisions(views), dashboards)
    boards = posexplode_outer("boards").alias("place", "dashboard")
    required_df = (
        views.select("slug", "boards")
        .distinct()
        .select("slug", boards)
        .withColumn("file_name", build_image_name())
    )
    bundles = complete_bundles(required_df, rendered_files, ["slug"], "place")
    return lookup_join(views, bundles, "slug").selectExpr(
        "*",
        "get(missing_files, 0) AS missing_file",
        "CASE WHEN collides THEN 'collision' WHEN NOT is_complete THEN 'missing' ELSE 'ready' END AS outcome",
    )


def _mail(run_date: date, settings: Settings) -> Message:
    def build_url(dashboard: Column) -> Column:
        return view_url(
            settings.dashboards_link + VIEWS_PATH, dashboard, {"View": "entry_name"}
        )

    subject = concat(lit("Staffing - "), "entry_name")
    images = zip_with(
        "needed_files",
        "boards",
        lambda image, dashboard: html_image_link(image, build_url(dashboard)),
    )
    body = format_string(
        "<html><body>%s<p>You subscribe to %s.</p></body></html>",
        array_join(images, "<br>"),
        html_link(subject, "footer_url"),
    )
    to_addr = route_by_weekday(run_date, "to_addr", "wednesday_addr")
    support_addr = settings.support_addr
    attachments = col("needed_files")
    return Message(
        to_addr,
        subject,
        body,
        bcc_addr=support_addr,
        attachments=attachments,
        content_type="text/html",
    )


def subscription_outbox(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RUN_DATES,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each run date, queue one email per view whose images all exist. Wednesdays have separate recipients.

    Views with a missing image or a file name collision are reported to support instead.
    """
    views = load_subscribed_views(spark, data_dir)
    dashboards = list_dashboards(spark, data_dir, LIST_NAME)
    status_df = with_subscription_status(
        views, dashboards, open_drive(spark, data_dir, RENDERED_FOLDER)
    )
    is_ready = expr("outcome = 'ready'")
    footer_url = view_url(
        settings.dashboards_link + VIEWS_PATH, get("boards", 0), {"View": "entry_name"}
    )
    status_df = materialize(
        status_df.withColumn("footer_url", when(is_ready, footer_url)), "subscriptions"
    )
    failure_message = delivery_failure(
        "entry_name", concat_ws(": ", "outcome", "missing_file"), settings.support_addr
    )

    outboxes = []
    for run_date in run_dates:
        messages = build_outbox(
            status_df, _mail(run_date, settings), is_ready, failure_message
        )
        run = Run.start(spark, "subscription_outbox", out_dir, run_date)
        run.deliver(messages, RENDERED_FOLDER, "entry_id", "outcome")
        outboxes.append(messages.withColumn("run_date", lit(run_date)))
    output_cols = (
        "run_date",
        "entry_id",
        "outcome",
        "missing_file",
        "to_addr",
        "subject",
        "attachments",
        "footer_url",
    )
    return append_pages(*outboxes).selectExpr(*output_cols, "body AS body_html")
