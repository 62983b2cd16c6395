"""Sorting, row numbering and ranking without a window over a whole table or group.

``row_number()`` sends each group to a single task. Here a range sort spreads every group over as many
partitions as it needs, each partition is numbered locally, and offsets derived from the partition
sizes convert the local row numbers into positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgerloom.operators.joins import is_broadcastable, lookup_join, lookup_side
from ledgerloom.storage import materialize

ROW_ORDER = "row_order"
POSITION = "position"

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33

# Running totals are computed in buckets of at most 2**_STRETCH_BITS rows.
_STRETCH_BITS = 18


def sort_report(
    df: DataFrame,
    keys: Sequence[str],
    descending: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``by``, then ``keys``, in code point order with nulls last; ascending unless listed in ``descending``.

    Adds a monotonically increasing ``row_order`` column, so that the order can be recovered after a write.
    Ties are broken by source partition ID, so that large numbers of duplicates don't skew one task.
    Unlike a random salt, this is deterministic across task retries.
    """
    sort_exprs = [
        desc_nulls_last(key) if key in descending else asc_nulls_last(key)
        for key in (*by, *keys)
    ]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_exprs, "_origin")
        .drop("_origin")
    )
    return sorted_df.withColumn(ROW_ORDER, monotonically_increasing_id())


def with_positions(sorted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace ``row_order`` with a 1-based ``position`` per group in the materialized output of :func:`sort_report`."""
    sliced_df = sorted_df.withColumn(
        "_slice", shiftright(ROW_ORDER, _ROW_BITS).cast("int")
    )
    if by:
        return positions_from_slices(sliced_df, by, "_slice").drop("_slice")
    sizes = dict(
        sliced_df.groupBy("_slice").count().collect()
    )  # Collects only one row per sort partition.
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    position = expr(f"{offset_sql} + ({ROW_ORDER} & {2**_ROW_BITS - 1})")
    return sliced_df.withColumn(POSITION, position).drop("_slice", ROW_ORDER)


def positions_from_slices(
    df: DataFrame, by: Sequence[str], slice_column: str
) -> DataFrame:
    """Replace ``row_order``, which must be consecutive within each ordered slice of a group, with ``position``."""
    keyed_df = df.withColumn("_group", struct(*by))
    slice_stats = keyed_df.groupBy("_group", slice_column).agg(
        count("*").alias("size"), F.min(ROW_ORDER).alias("first")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy(slice_column)
    )
    offsets = slice_stats.select(
        "_group",
        slice_column,
        (cumulative_count - expr("size + first - 1")).alias("_shift"),
    )
    offsets = lookup_side(offsets)
    joined_df = keyed_df.join(offsets, ["_group", slice_column], "left")
    if not is_broadcastable(offsets):
        # A shuffle may reorder the rows of a slice, and writers batch runs of consecutive rows.
        joined_df = joined_df.sortWithinPartitions(ROW_ORDER)
    return joined_df.withColumn(POSITION, expr(f"{ROW_ORDER} + _shift")).drop(
        "_group", "_shift", ROW_ORDER
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    descending: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within each ``by`` group in :func:`sort_report` order."""
    return with_positions(
        materialize(sort_report(df, keys, descending, by), "sorted"), by
    )


def with_ranks(
    numbered_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    rows_per_salt: int = 16_384,
) -> DataFrame:
    """Add a rank derived from ``position``. Rows that tie on ``keys`` share their minimum position.

    Tied rows have consecutive positions, so salting the join by position spreads a large tie over many tasks.
    """
    keyed_df = numbered_df.withColumns(
        {"_key": struct(*keys), "_salt": expr(f"{POSITION} DIV {rows_per_salt}")}
    )
    position_ranges = keyed_df.groupBy("_key").agg(
        F.min(POSITION).alias("_first"), F.max(POSITION).alias("_last")
    )
    salts_sql = f"explode(sequence(_first DIV {rows_per_salt}, _last DIV {rows_per_salt})) AS _salt"
    ties = position_ranges.filter("_last > _first").selectExpr(
        "_key", salts_sql, "_first"
    )
    ranked_df = lookup_join(keyed_df, ties, ["_key", "_salt"], "left")
    return ranked_df.withColumn(output_col, coalesce("_first", POSITION)).drop(
        "_key", "_salt", "_first"
    )


def running_total(
    df: DataFrame, value_col: str, by: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group, ordered by the unique integer ``order``.

    Rows are bucketed by ``order`` and summed in parallel, so only the bucket totals need a group-wide window.
    """
    bucket_keys = [*by, "_stretch"]
    bucketed_df = df.withColumn("_stretch", shiftright(order, _STRETCH_BITS))

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col(value_col)

    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    joined_df = bucketed_df.join(
        bucket_totals.select(
            *bucket_keys, sum_preceding(by, "_stretch").alias("_carry")
        ),
        bucket_keys,
    )
    return joined_df.withColumn(
        output_col, col("_carry") + sum_preceding(bucket_keys, order)
    ).drop("_stretch", "_carry")


def first_row(df: DataFrame, order: Sequence[str]) -> Row | None:
    """Return the first row in ascending ``order`` with nulls last, or ``None`` if ``df`` is empty."""
    return df.orderBy(*map(asc_nulls_last, order)).first()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, with nulls lowest. Uses map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
