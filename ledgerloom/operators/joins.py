"""Join and union helpers, and the size estimates used to choose a join strategy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom.storage import materialize

ROWS_PER_SALT = 1 << 19

_UNKNOWN_SIZE = 2**63 - 1
_INPUT_BYTES_PER_FILE = 4 << 20
# This many hashes always fit in a query plan, and any remaining key holds at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 1 << 16


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the table is known to be under ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate ignores how many rows an ``explode`` makes, so it says nothing about a plan that has one.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    spark = df.sparkSession
    if plan.containsPattern(
        spark._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    ):
        return False
    return (
        int(plan.stats().sizeInBytes())
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def scanned_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest file scan in the plan, or 0 if there is none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the task count for work that is expensive relative to its input size, with at least one task per core."""
    input_bytes = 0 if df.isStreaming else scanned_bytes(df)
    return max(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // bytes_per_task
    )


def coalesce_small_output(df: DataFrame) -> DataFrame:
    """Coalesce based on input size to avoid writing one tiny file per shuffle partition."""
    return df.coalesce(task_count(df, _INPUT_BYTES_PER_FILE))


def lookup_side(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table with few rows per key for a join with a large, possibly skewed, table.

    A table that Spark already knows to be under ``spark.sql.autoBroadcastJoinThreshold`` is returned
    unchanged. Any other is materialized, so that the join is planned from its actual size. If that is
    under the threshold, it is broadcast and the large side is never shuffled. Otherwise both sides
    are shuffled and adaptive query execution (AQE) splits the hot keys, which it can do against a
    materialized table but not against an aggregate that shares the join's shuffle.
    """
    return (
        lookup_df if is_broadcastable(lookup_df) else materialize(lookup_df, "lookup")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a derived lookup table, prepared by :func:`lookup_side`."""
    return df.join(lookup_side(lookup_df), on if isinstance(on, str) else list(on), how)


def _salt_count(df: DataFrame, key: str, rows_per_salt: int) -> Column:
    """Return the number of salts per key as an inline expression, since joining to look it up could itself be skewed."""
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    salt_counts = df.groupBy(key_hash.alias("hash")).agg(
        ceil(F.count("*") / rows_per_salt).alias("shares")
    )
    hot_keys = (
        salt_counts.filter("shares > 1")
        .orderBy(desc("shares"), "hash")
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    keys_by_count = groupby(hot_keys, key=lambda row: row.shares)
    return coalesce(
        *(
            when(key_hash.isin([row.hash for row in rows]), count)
            for count, rows in keys_by_count
        ),
        lit(1),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join an arbitrarily skewed ``df`` with a lookup table that has few rows per key.

    Unless the lookup table is broadcastable, the keys are counted first. The rows of each hot key, including null, are
    then salted by source partition ID, and the matching lookup rows are replicated to every salt. This balances the
    join regardless of the session's AQE settings, and keeps the salts deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    num_salts = _salt_count(df, key, rows_per_salt)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spark_partition_id()), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def append_pages(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
