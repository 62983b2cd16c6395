"""An exact similarity join on edit distance 1 or 2 that avoids a cross join.

Each key is split into five segments. Two edits affect at most two of them, so a similar key contains the
other three, shifted by at most two positions; only keys that share such a signature are compared. When
many keys on both sides share a signature (e.g. a long, common company suffix), they are matched on
their deletion variants instead, which only keys a few edits apart have in common.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, count_if, least, levenshtein

from ledgerloom.operators.joins import task_count
from ledgerloom.storage import materialize_observed

MAX_EDITS = 2
NUM_SEGMENTS = 5

# Signatures with more keys than this on both sides are matched on deletion variants. Each key has
# several hundred variants, so below this threshold it is cheaper to compare the keys directly.
HOT_SIGNATURE_THRESHOLD = 256

_SALT_COLUMNS = ("left_salts", "right_salts")

# Each key expands into dozens of signatures, so keep the input per task small.
_BYTES_PER_TASK = 2 << 20


def _edit_patterns() -> list[tuple[int, int, int, int]]:
    """List every way to edit two segments, as their two indexes followed by each one's change in length."""
    length_deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    patterns = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            # Adjacent segments form a single gap, which also covers both edits falling in one segment.
            patterns += [(first, second, 0, delta) for delta in length_deltas]
        else:
            patterns += [
                (first, second, *deltas) for deltas in product((-1, 0, 1), repeat=2)
            ]
    return patterns


def _segment_signatures(
    keys: DataFrame, patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each key and edit pattern, hash the original length and the unedited segments."""
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in patterns)
    exploded_df = keys.selectExpr(
        "key",
        f"inline(array({patterns_sql})) AS (first, second, first_growth, second_growth)",
    )
    sized_df = exploded_df.selectExpr(
        "*", "length(key) - first_growth - second_growth AS size"
    )

    def start_offset(segment: str) -> str:
        return f"CAST(({segment}) * size DIV {NUM_SEGMENTS} AS INT)"

    prefix = f"left(key, {start_offset('first')})"
    middle = f"substr(key, {start_offset('first + 1')} + first_growth + 1, {start_offset('second')} - {start_offset('first + 1')})"
    suffix = f"right(key, size - {start_offset('second + 1')})"
    return sized_df.selectExpr(
        "key",
        f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS signature",
    )


def _deletion_variants(keys: DataFrame) -> DataFrame:
    """Hash every variant of each key with up to two characters deleted. Position 0 means no deletion."""
    single_deletions = keys.selectExpr(
        "key", "explode(sequence(0, length(key))) AS later"
    )
    double_deletions = single_deletions.selectExpr(
        "*", "explode(sequence(0, greatest(later - 1, 0))) AS earlier"
    )
    variant_sql = "concat(left(key, earlier - 1), substr(key, earlier + 1, later - earlier - 1), substr(key, later + 1))"
    return double_deletions.selectExpr(
        "key", f"xxhash64({variant_sql}) AS signature"
    ).distinct()


def _find_similar_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    # Spark's size estimate ignores exploded rows, so hint a sort-merge join to prevent a broadcast.
    left = left.withColumnRenamed("key", "left_key").hint("merge")
    pairs = left.join(
        right.withColumnRenamed("key", "right_key"),
        [name for name in right.columns if name != "key"],
    )
    distance = levenshtein("left_key", "right_key", MAX_EDITS).alias("edit_distance")
    return (
        pairs.filter("left_key != right_key")
        .select("left_key", "right_key", distance)
        .filter("edit_distance > 0")
    )


def similar_keys(
    left: DataFrame, right: DataFrame, crowd: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Return every ``left_key`` and ``right_key`` pair at ``edit_distance`` 1 or 2.

    Both inputs must be materialized and unique on ``key``. ``right`` is expanded more than ``left``, so it should be
    the side with fewer keys. A signature is hot on a side when more than ``crowd`` keys share it.
    """
    num_partitions = max(task_count(side, _BYTES_PER_TASK) for side in (left, right))
    left, right = (side.repartition(num_partitions, "key") for side in (left, right))
    patterns = _edit_patterns()
    same_length_patterns = [pattern for pattern in patterns if pattern[2:] == (0, 0)]
    signature_dfs = [
        _segment_signatures(left, same_length_patterns),
        _segment_signatures(right, patterns),
    ]

    num_salts = ceil(count("*") / max(crowd, 0.5))
    hot_by_side = [
        side.groupBy("signature").agg(num_salts.alias(name)).filter(f"{name} > 1")
        for side, name in zip(signature_dfs, _SALT_COLUMNS)
    ]
    hot_df = hot_by_side[0].join(hot_by_side[1], "signature", "full").fillna(1)
    hot_df, metrics = materialize_observed(
        hot_df, "hot", size=count("*"), crowded=count_if(least(*_SALT_COLUMNS) > 1)
    )
    if not metrics["size"]:
        return _find_similar_pairs(*signature_dfs).distinct()

    pairs = _find_similar_pairs(
        _salt_hot_signatures(signature_dfs[0], hot_df, *_SALT_COLUMNS),
        _salt_hot_signatures(signature_dfs[1], hot_df, *reversed(_SALT_COLUMNS)),
    )
    if metrics["crowded"]:
        hot_on_both_sides = hot_df.filter(least(*_SALT_COLUMNS) > 1)
        hot_key_dfs = [
            side.join(hot_on_both_sides, "signature", "left_semi")
            .select("key")
            .distinct()
            for side in signature_dfs
        ]
        variants = [
            _deletion_variants(keys.repartition(num_partitions, "key"))
            for keys in hot_key_dfs
        ]
        pairs = pairs.unionByName(_find_similar_pairs(*variants))
    return pairs.distinct()


def _salt_hot_signatures(
    signatures: DataFrame, hot_df: DataFrame, salts_col: str, other_salts_col: str
) -> DataFrame:
    """For signatures that are hot on only one side, salt that side's keys and replicate the other's to every salt."""
    joined_df = (
        signatures.join(hot_df, "signature", "left")
        .fillna(1, [salts_col, other_salts_col])
        .filter(least(salts_col, other_salts_col) == 1)
    )
    salts_sql = f"if({salts_col} > 1, array(pmod(xxhash64(key), {salts_col})), sequence(0, {other_salts_col} - 1))"
    return joined_df.selectExpr("key", "signature", f"explode({salts_sql}) AS salt")
