"""Find and drop the trailer rows (totals) at the end of dashboard exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    call_function,
    desc,
    get,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from ledgerloom.operators.joins import is_broadcastable, lookup_side

# The Bloom filter uses one 64-bit word per trailer row, up to this limit.
_MAX_BLOOM_FILTER_WORDS = 1 << 20


def trailer_rows(
    df: DataFrame, n: int, by: str = "source_file", order: str = "row_ord"
) -> DataFrame:
    """Return the last ``n`` rows of each file.

    Spark also applies the ``row_number`` limit on the map side, so each task shuffles at most ``n`` rows
    per file, regardless of file size.
    """
    reverse_row_number = row_number().over(Window.partitionBy(by).orderBy(desc(order)))
    return (
        df.withColumn("_from_end", reverse_row_number)
        .filter(f"_from_end <= {n}")
        .drop("_from_end")
    )


def drop_trailer_rows(
    df: DataFrame,
    n: int,
    by: str = "source_file",
    order: str = "row_ord",
    whole: DataFrame | None = None,
) -> DataFrame:
    """Drop the last ``n`` rows of each file, regardless of content.

    If ``df`` is filtered, pass the unfiltered DataFrame as ``whole``.

    Trailers are identified from ``by`` and ``order`` alone, and ``df`` is never shuffled in full. If there are too many
    to broadcast, a size-bounded Bloom filter lets nearly all other rows bypass the anti join.
    """
    join_keys = [by, order]
    trailers = lookup_side(
        trailer_rows((df if whole is None else whole).select(join_keys), n, by, order)
    )
    if is_broadcastable(trailers):
        return df.join(trailers, join_keys, "left_anti")
    is_candidate = _bloom_filter_condition(trailers)
    return df.filter(~is_candidate).unionByName(
        df.filter(is_candidate).join(trailers, join_keys, "left_anti")
    )


def _bloom_filter_condition(keys_df: DataFrame) -> Column:
    """Build a Bloom filter predicate matching every key in the materialized ``keys_df``, with few false positives."""
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(
        shiftright(key_hash, 18), lit(min(keys_df.count() + 1, _MAX_BLOOM_FILTER_WORDS))
    ).cast("int")
    mask = lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    nonzero_words = keys_df.groupBy(word_index.alias("place")).agg(
        bit_or(mask).alias("bits")
    )
    zero_padding = (
        "array_repeat(0L, word.place - coalesce(get(words, index - 1).place, -1) - 1)"
    )
    bit_array = nonzero_words.selectExpr(
        "sort_array(collect_list(struct(place, bits))) AS words"
    ).selectExpr(
        f"flatten(transform(words, (word, index) -> array_append({zero_padding}, word.bits)))"
    )
    return get(bit_array.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)
