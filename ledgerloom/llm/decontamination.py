"""Detect benchmark contamination in training documents using winnowing. No Python code runs on the executors.

Winnowing selects the k-gram with the minimum hash in each window of words (Schleimer, Wilkerson and Aiken, 2003).
Two texts that share a full window therefore share a fingerprint, even though most k-grams are never looked up.
Each fingerprint that a document shares with the benchmark is expanded to its surrounding windows, which are then
compared word for word, so there are no false negatives or false positives.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    decode,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.frames import (
    nest_input_columns,
    merge_spans,
    settle,
    total_span_length,
    unnest_input_columns,
    utf8_bytes,
)
from ledgerloom.operators.joins import lookup_join

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Maximum number of 64-bit rows in the benchmark fingerprint bitmap, so that it can always be broadcast.
_BITMAP_ROWS = 1 << 21


class _FingerprintScheme(NamedTuple):
    """Winnowing parameters for the window ``lengths``: ``gram`` words per k-gram, ``choices`` k-grams per selection."""

    lengths: list[int]
    gram: int
    choices: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. The following columns are added or replaced:

    - ``n_words``: the word count; ``n_hit``: the words in matched windows; ``contaminated``: whether any matched;
    - ``hit_spans``: the maximal runs of matched words, as word offsets ``start`` and exclusive ``end``;
    - ``item_ids``: the ids of the matched items, as sorted strings.

    Null texts and texts without words never match, on either side. Long texts are not truncated. Duplicate items
    count once, and an item with a null id can match but isn't listed. Rows with duplicate or null ids are each
    evaluated on their own text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    nested_df = nest_input_columns(
        docs, doc=struct(col(id_col).alias("id"), xxhash64(text_col).alias("version"))
    )
    text = coalesce(col("row")[text_col], lit(""))
    items = benchmark.select(
        col("item_id").cast("string"), _normalized_words("text").alias("words")
    )
    items = settle(
        items.withColumn("length", least(size("words"), lit(window))).filter(
            "length > 0"
        ),
        "items",
    )

    texts = nested_df.select("doc", _normalized_words(text).alias("words"))
    hits_by_scheme = [
        _find_occurrences(texts, items, scheme)
        for scheme in _build_schemes(items, window)
    ]
    hits = settle(reduce(DataFrame.unionByName, hits_by_scheme), "hits")
    matched_items = hits.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    annotated_df = lookup_join(
        nested_df, merge_spans(hits, ["doc"]).join(matched_items, "doc"), "doc", "left"
    )
    spans = coalesce("spans", array())
    return unnest_input_columns(
        annotated_df,
        n_words=regexp_count(text, lit(_WORD)).cast("long"),
        n_hit=total_span_length(spans),
        contaminated=isnotnull("spans"),
        hit_spans=spans,
        item_ids=coalesce("item_ids", array()),
    )


def _normalized_words(text: Column | str) -> Column:
    """Tokenize text into words that compare equal if and only if they differ at most in ASCII case.

    Decoded as Latin-1, a non-ASCII character is several bytes, of which ``lower`` can change only the first. This
    cannot cause collisions, because the number of continuation bytes determines the original lead byte.
    """
    return regexp_extract_all(
        lower(decode(utf8_bytes(text), "ISO-8859-1")), lit(_WORD), 0
    )


def _build_schemes(items: DataFrame, window: int) -> list[_FingerprintScheme]:
    """Build one scheme for full windows and denser ones for shorter items, each up to twice its minimum length."""
    buckets: list[list[int]] = []
    for (length,) in sorted(
        items.filter(col("length") < window).select("length").distinct().collect()
    ):
        if not buckets or length > 2 * buckets[-1][0]:
            buckets.append([])
        buckets[-1].append(length)
    return [
        _FingerprintScheme(lengths, lengths[0] // 2 + 1, lengths[0] - lengths[0] // 2)
        for lengths in (*buckets, [window])
    ]


def _gram_hashes(words: Column | str, gram_size: int) -> Column:
    """Hash the k-gram at each position by repeated doubling; null where fewer than ``gram_size`` words remain."""
    steps = [min(2**i, gram_size - 2**i) for i in range((gram_size - 1).bit_length())]

    def extend_hashes(hashes: Column, step: Column) -> Column:
        shifted = F.slice(hashes, step + 1, size(hashes))
        return zip_with(
            hashes, shifted, lambda left, right: xxhash64(left).bitwiseXOR(right)
        )

    return aggregate(
        lit(steps).cast("array<int>"),
        transform(words, lambda word: xxhash64(word)),
        extend_hashes,
    )


def winnow(texts: DataFrame, gram_size: int, grams_per_window: int) -> DataFrame:
    """Return one row per ``fingerprint`` of the ``words`` array, with its position in ``place``.

    A k-gram is selected if it has the minimum hash in some window of ``grams_per_window`` k-grams. Ties go to the
    leftmost k-gram, so the selection depends on nothing outside the window.
    """

    def count_dominated(direction: int) -> Column:
        count = lit(grams_per_window - 1)
        for distance in reversed(range(1, grams_per_window)):
            neighbour = get("grams", col("place") + direction * distance)
            current = col("fingerprint")
            count = when(
                current <= neighbour if direction > 0 else current < neighbour, count
            ).otherwise(distance - 1)
        return count

    hashed = texts.withColumn("grams", _gram_hashes("words", gram_size))
    grams = hashed.select("*", posexplode_outer("grams").alias("place", "fingerprint"))
    return grams.filter(
        isnotnull("fingerprint")
        & (count_dominated(-1) + count_dominated(1) >= grams_per_window - 1)
    ).drop("grams")


def _find_occurrences(
    texts: DataFrame, items: DataFrame, scheme: _FingerprintScheme
) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``item_id`` for every occurrence of a window covered by ``scheme``."""
    items = items.filter(col("length").isin(scheme.lengths))
    fingerprints = settle(
        winnow(items, scheme.gram, scheme.choices).select("fingerprint").distinct(),
        "fingerprints",
    )

    # The bitmap filters out nearly all corpus fingerprints during the scan, even if the benchmark needs a shuffle join.
    bitmap_row = pmod(shiftright("fingerprint", 6), lit(_BITMAP_ROWS))
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = fingerprints.groupBy(bitmap_row.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )
    seeds = (
        winnow(texts, scheme.gram, scheme.choices)
        .withColumn("cell", bitmap_row)
        .join(broadcast(bitmap), "cell")
    )
    context_start = greatest(col("place") - scheme.choices + 1, lit(0))
    context = F.slice(
        "words", context_start + 1, col("place") - context_start + scheme.lengths[-1]
    )
    seeds = seeds.filter(col("bits").bitwiseAND(bit_mask) != 0)
    seeds = seeds.select(
        "doc", "fingerprint", context_start.alias("first"), context.alias("words")
    )
    hits = settle(seeds, "seeds").join(fingerprints, "fingerprint", "left_semi")

    candidate_windows = _explode_windows(
        hits.withColumn("length", explode(lit(scheme.lengths)))
    )
    benchmark_windows = _explode_windows(items).select("window", "item_id").distinct()
    return lookup_join(candidate_windows, benchmark_windows, "window").selectExpr(
        "doc", "first + offset AS start", "first + offset + length AS end", "item_id"
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into sliding windows of ``length`` words, each with its ``offset`` and ``window`` text."""
    max_offset = size("words") - col("length")
    offsets_df = df.filter(max_offset >= 0).withColumn(
        "offset", explode(sequence(lit(0), max_offset))
    )
    return offsets_df.withColumn(
        "window", array_join(F.slice("words", col("offset") + 1, "length"), " ")
    )
