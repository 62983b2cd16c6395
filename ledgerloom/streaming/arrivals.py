"""Streaming jobs that process files as they land on the shared drive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.operators import lookup_join, with_boards
from ledgerloom.plans.feeds import customs, treasury
from ledgerloom.plans.feeds.replay import TreasuryStore
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.subscriptions import delivery
from ledgerloom.sinks import append_once
from ledgerloom.sources import is_waiting, list_dashboards, manifest_lines, stream_drive
from ledgerloom.storage import materialize
from ledgerloom.streaming.incremental import (
    ingest_incremental,
    upsert_streaming_aggregate,
)


def treasury_feed_stream(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert the treasury workbooks that have landed since the last call, and return all rows converted so far.

    The stream reads each file only once; use ``failed_file_replay`` to retry failed workbooks.
    """
    store = TreasuryStore.open(spark, out_dir, run_date)
    new_files_df = stream_drive(spark, data_dir, treasury.LANDING).filter(
        is_waiting(".xlsx")
    )
    ingest_incremental(new_files_df, store.convert, store.run.path("progress"))
    return store.rows()


def customs_archive_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release each customs CSV for archiving exactly once, when it has landed and is listed in a load manifest.

    The CSV and manifest may arrive in either order. Released files are appended to the ``released`` table.
    """
    run = Run.start(spark, "customs_archive_stream", out_dir)
    is_manifest = col("folder") == customs.MANIFEST_FOLDER
    files_df = stream_drive(
        spark, data_dir, customs.LANDING, customs.MANIFEST_FOLDER
    ).filter(is_manifest | is_waiting(".csv"))
    csv_names = when(is_manifest, manifest_lines()).otherwise(array("file_name"))
    file_status_df = (
        files_df.withColumn("csv_name", explode(csv_names))
        .filter(is_waiting(".csv", "csv_name"))
        .groupBy("csv_name")
        .agg(
            F.min(when(~is_manifest, col("modified_at"))).alias("landed_at"),
            F.min(when(is_manifest, struct("modified_at", "file_name"))).alias(
                "manifest"
            ),
        )
        .selectExpr(
            "csv_name",
            "landed_at",
            "manifest.file_name AS manifest_name",
            "if(manifest IS NULL OR landed_at IS NULL, NULL, greatest(manifest.modified_at, landed_at)) AS archived_at",
        )
    )

    def append_released_files(changes_df: DataFrame) -> None:
        append_once(
            changes_df.filter("archived_at IS NOT NULL"),
            run.path("released"),
            ["csv_name"],
        )

    return upsert_streaming_aggregate(
        file_status_df, ["csv_name"], run.path("files"), append_released_files
    ).filter("landed_at IS NOT NULL")


def _compute_bundle_status(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.withColumn(
        "missing_files", expr("array_except(needed, coalesce(found, array()))")
    ).selectExpr(
        "entry_id",
        "entry_name",
        "size(needed) - size(missing_files) AS found_count",
        "missing_files",
        "if(size(missing_files) = 0 AND size(needed) > 0, last_arrival, NULL) AS ready_at",
    )


def bundle_completion_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track rendered images and enqueue each subscription exactly once, when all of its images have arrived.

    Complete bundles are appended to the ``queued`` table. Returns the status of all subscriptions.
    """
    run = Run.start(spark, "bundle_completion_stream", out_dir)
    dashboards = list_dashboards(spark, data_dir, delivery.LIST_NAME)
    image_names = transform(
        array_distinct("boards"), lambda dashboard: delivery.build_image_name(dashboard)
    )
    views_df = with_boards(delivery.load_subscribed_views(spark, data_dir), dashboards)
    views_df = materialize(
        views_df.select(
            "entry_id", "entry_name", "slug", sort_array(image_names).alias("needed")
        ),
        "views",
    )

    required_files_df = views_df.select(
        "slug", explode("needed").alias("file_name")
    ).distinct()
    new_files_df = stream_drive(spark, data_dir, delivery.RENDERED_FOLDER).join(
        required_files_df, "file_name"
    )
    # State per bundle is bounded: at most one file name per dashboard.
    progress_df = new_files_df.groupBy("slug").agg(
        collect_set("file_name").alias("found"),
        F.max("modified_at").alias("last_arrival"),
    )

    def enqueue_complete_bundles(changes_df: DataFrame) -> None:
        complete_df = _compute_bundle_status(views_df.join(changes_df, "slug")).filter(
            "ready_at IS NOT NULL"
        )
        append_once(
            complete_df.select("entry_id", "entry_name", "ready_at"),
            run.path("queued"),
            ["entry_id"],
        )

    bundles_df = upsert_streaming_aggregate(
        progress_df, ["slug"], run.path("bundles"), enqueue_complete_bundles
    )
    return _compute_bundle_status(lookup_join(views_df, bundles_df, "slug", "left"))
