"""Report bursting: split a report by recipient, handling all recipients in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.operators.joins import lookup_join


def burst_rows(facts: DataFrame, recipients: DataFrame, key: str) -> DataFrame:
    """Return the fact rows that match a recipient on ``key``. Duplicate recipients do not duplicate rows."""
    return lookup_join(facts, recipients.select(key).distinct(), key, "left_semi")


def recipients_without_data(
    recipients: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Return the recipients with no matching fact rows."""
    return lookup_join(recipients, facts.select(key).distinct(), key, "left_anti")


def flag_presence(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_keys, key, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def burst_matrix(views: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Return one row per view and dashboard pair, joined on ``list_name``."""
    return views.join(dashboards, "list_name")


def with_boards(entries: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Add a ``boards`` array of the dashboards for each entry's ``list_name``, in sheet order. Assumes short lists."""
    sorted_boards = expr(
        "sort_array(collect_list(struct(dashboard_id, dashboard))).dashboard AS boards"
    )
    joined = lookup_join(
        entries, dashboards.groupBy("list_name").agg(sorted_boards), "list_name", "left"
    )
    return joined.withColumn("boards", coalesce("boards", array()))


def complete_bundles(
    expected: DataFrame, artifacts: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Check each bundle's expected files against the existing artifacts, matching on ``file_name``.

    Returns one row per ``key`` with the arrays ``needed_files`` and ``missing_files``, sorted by ``order``, and
    ``is_complete``. A bundle with no expected files is represented by a null ``file_name`` and is incomplete.
    """
    flagged = flag_presence(expected, artifacts, "file_name", "_found")
    file_status = when(isnotnull("file_name"), struct(order, "file_name", "_found"))
    bundles = flagged.groupBy(*key).agg(
        sort_array(collect_list(file_status)).alias("needs")
    )
    return bundles.selectExpr(
        *key,
        "needs.file_name AS needed_files",
        "filter(needs, need -> NOT need._found).file_name AS missing_files",
        "size(needs) > 0 AND forall(needs, need -> need._found) AS is_complete",
    )


def flag_collisions(
    entries: DataFrame, name_col: str = "entry_name", slug_col: str = "slug"
) -> DataFrame:
    """Add a boolean ``collides``, true when different names share a slug and would map to the same files."""
    distinct_names = entries.select(slug_col, name_col).distinct()
    colliding_slugs = (
        distinct_names.groupBy(slug_col)
        .agg(expr("count(*) > 1 AS collides"))
        .filter("collides")
    )
    return lookup_join(entries, colliding_slugs, slug_col, "left").fillna(
        {"collides": False}
    )
