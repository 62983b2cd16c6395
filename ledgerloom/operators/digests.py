"""Build message digests by concatenating each group's records in order.

Groups can be arbitrarily large, but Spark limits the size of a single value. Each digest is therefore built as
ordered parts in separate tasks. Concatenating the parts gives the same text regardless of how many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, struct, when

from ledgerloom.functions import HtmlList, HtmlTable
from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import POSITION, number_rows
from ledgerloom.storage import materialize

LINES_PER_PART = 1000


def digest_parts(
    df: DataFrame,
    group_cols: Sequence[str],
    line_expr: Column,
    order: Sequence[str],
    descending: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Return one row per group and ``part_no`` (1 to ``part_count``) with ``line_count`` and concatenated ``lines``."""
    numbered = number_rows(df, order, descending, group_cols).withColumns(
        {"_line": line_expr, "_group": struct(*group_cols)}
    )
    part_no = expr(f"CAST(({POSITION} - 1) DIV {lines_per_part} + 1 AS INT) AS part_no")
    lines = expr(f"listagg(_line) WITHIN GROUP (ORDER BY {POSITION}) AS lines")
    parts = materialize(
        numbered.groupBy("_group", part_no).agg(count("*").alias("line_count"), lines),
        "digest",
    )
    multipart_groups = (
        parts.filter("part_no > 1")
        .groupBy("_group")
        .agg(F.max("part_no").alias("part_count"))
    )
    with_part_count = lookup_join(parts, multipart_groups, "_group", "left").fillna(
        {"part_count": 1}
    )
    return with_part_count.select(
        "_group.*", "part_no", "part_count", "line_count", "lines"
    )


def framed(
    prefix: Column | str, part: ColumnOrName, suffix: Column | str = ""
) -> Column:
    """Prepend ``prefix`` to the first part of a digest and append ``suffix`` to the last."""
    is_first = expr("part_no = 1")
    is_last = expr("part_no = part_count")
    return concat(
        when(is_first, prefix).otherwise(""), part, when(is_last, suffix).otherwise("")
    )


def group_digest_html(
    df: DataFrame,
    group_cols: Sequence[str],
    layout: HtmlTable | HtmlList,
    order: Sequence[str],
    descending: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Return :func:`digest_parts` plus an ``html`` column whose parts concatenate to one table or list per group."""
    parts = digest_parts(
        df, group_cols, layout.line(), order, descending, lines_per_part
    )
    return parts.withColumn("html", framed(layout.opening, "lines", layout.closing))


def join_parts(
    parts: DataFrame, group_cols: Sequence[str], text_col: str = "lines"
) -> DataFrame:
    """Concatenate each group's ``text_col`` into a single part, for inspection rather than delivery.

    The result is subject to Spark's 2 GB limit per value, whereas a multipart digest has no total size limit.
    """
    full_text = expr(
        f"listagg({text_col}) WITHIN GROUP (ORDER BY part_no) AS {text_col}"
    )
    groups = parts.groupBy(*group_cols).agg(
        F.sum("line_count").alias("line_count"), full_text
    )
    return groups.withColumns({"part_no": lit(1), "part_count": lit(1)})
