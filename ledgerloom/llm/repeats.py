"""Exact substring deduplication: remove passages found in an earlier document, using one suffix array per shard.

A *window* is a substring of the minimum match length. Identical windows must be colocated, so sharding is by content:

1. The *anchor* of a window is its minimizer: the half-length substring with the smallest hash. Identical windows have
   identical anchors, so only text around anchors shared by multiple documents can be duplicated.
2. Each shared anchor is assigned an *owner*: one of its occurrences, chosen so that adjacent anchors get the same
   owner. The surrounding text is routed to the owner's shard, so a long duplicate is shuffled as a single span.
3. Within a shard, suffixes that start with the same window are adjacent in the suffix array, and the longest common
   prefix (LCP) array gives the group boundaries. The window is removed from all but the group's earliest document.

An owner with too much text for one shard is split across several, and their windows are compared in an extra shuffle
first. Task size is therefore independent of the number of copies, and no duplicates are missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.arrays import (
    columns,
    search_sorted,
    flatten_binary,
    coalesce_batches,
    mix64,
    segment_indices,
    find_runs,
    split_batches,
)
from ledgerloom.llm.buckets import (
    RECORDS_PER_BUCKET,
    RecordLayout,
    bucket_count,
    collect_key_stats,
)
from ledgerloom.llm.frames import (
    nest_input_columns,
    merge_spans,
    settle,
    total_span_length,
    unnest_input_columns,
    utf8_bytes,
)
from ledgerloom.llm.suffix_array import permuted_lcp_array, suffix_array
from ledgerloom.operators.joins import lookup_join

SHARD_BYTES = 1 << 20

_HASH_BATCH_BYTES = 1 << 17
_OWNER_BYTES = (
    1 << 16
)  # long documents are split into chunks of this size, each a separate owner

_ANCHOR_LAYOUT = RecordLayout(anchor="u8", doc="i8", place="i4")
_SHARED_ANCHOR_LAYOUT = RecordLayout(doc="i8", owner="i8", place="i4")
_DUPLICATE_WINDOW_LAYOUT = RecordLayout(place="i4")
_SPAN_SCHEMA = "doc long, version long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns one row per input row, with these columns added or overwritten:

    - ``n_bytes`` and ``n_removed``;
    - ``removed_spans``: the maximal removed ranges, as byte offsets ``start`` and exclusive ``end``;
    - ``kept_bytes``: the exact remaining bytes; ``kept_text``: the same, without partially removed characters.

    Matches are computed on the original input and never cross document boundaries; repeats within a single document
    are kept. A null text is treated as empty and its ``kept_text`` is null. Rows with a null id are left unchanged and
    do not affect other rows. Rows that share an id, whether identical or not, are processed independently and are not
    deduplicated against each other. Texts of any length are searched in full, and a duplicate longer than a shard is
    split across several. A task needs about 100 bytes of memory per byte of its shard.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    rows = nest_input_columns(
        docs, doc=col(id_col).cast("long"), version=xxhash64(text_col)
    )
    text = col("row")[text_col]
    data = utf8_bytes(text)
    texts = rows.select("doc", "version", data.alias("data")).filter("doc IS NOT NULL")

    candidate_spans = _find_candidate_spans(texts.drop("version"), min_bytes)
    candidate_spans = settle(
        _split_long_spans(candidate_spans, shard_bytes, min_bytes), "stretches"
    )
    fragments = settle(
        _extract_span_bytes(
            texts, _assign_shards(candidate_spans, shard_bytes), min_bytes
        ),
        "pieces",
    )
    removed_spans = settle(
        merge_spans(_find_repeated_spans(fragments, min_bytes), ["doc", "version"]),
        "repeats",
    )

    joined = rows.join(removed_spans, ["doc", "version"], "left")
    spans = coalesce("spans", array())
    joined = joined.withColumn("data", data).withColumn(
        "gaps", _bytes_outside_spans(col("data"), spans)
    )
    valid_utf8_gaps = transform(
        "gaps", lambda gap: btrim(make_valid_utf8(gap), lit("�"))
    )
    return unnest_input_columns(
        joined,
        n_bytes=F.length("data").cast("long"),
        n_removed=total_span_length(spans),
        removed_spans=spans,
        kept_bytes=concat_ws("", "gaps").cast("binary"),
        kept_text=when(isnull("spans"), text).otherwise(concat_ws("", valid_utf8_gaps)),
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, cast to strings so they can be concatenated in one step."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(data).cast("long"))

    def extract_gaps(content: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the bytes to a lambda variable so they are read from the row once rather than once per gap.
    return flatten(transform(array(data), extract_gaps))


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashed = left * np.uint32(0x9E3779B1)
    hashed ^= hashed >> 15
    hashed += right
    hashed *= np.uint32(0x85EBCA6B)
    return hashed


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash, document id and byte offset of every substring that has the minimum hash in some window."""
    anchor_length = _anchor_length(window_size)
    candidates_per_window = window_size - anchor_length + 1
    for batch in split_batches(batches, "data", _HASH_BATCH_BYTES):
        data, offsets = flatten_binary(batch["data"])
        if len(data) < window_size:
            continue
        half_hashes = _rolling_reduce(
            data.astype(np.uint32), (anchor_length + 1) // 2, _combine_hashes
        )
        heads = half_hashes[: len(half_hashes) - anchor_length // 2]
        tails = half_hashes[anchor_length // 2 :]
        hashes = _combine_hashes(heads, tails)
        min_hashes = np.pad(
            _rolling_reduce(hashes, candidates_per_window, np.minimum),
            candidates_per_window - 1,
        )
        positions = np.flatnonzero(
            hashes == _rolling_reduce(min_hashes, candidates_per_window, np.maximum)
        )
        row_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + anchor_length <= offsets[row_idx + 1]
        positions = positions[in_bounds]
        row_idx = row_idx[in_bounds]
        anchor = heads[positions].astype(np.uint64) << 32 | tails[positions]
        yield anchor, batch["doc"].to_numpy()[row_idx], positions - offsets[row_idx]


def _anchor_length(window_size: int) -> int:
    return window_size // 2 + 1


def _owner_rank(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Return a hash rank that is constant within each document chunk. The lowest-ranked occurrence owns an anchor."""
    return mix64(mix64(doc).view(np.int64) + place // _OWNER_BYTES).view(np.int64)


def _find_candidate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc``, ``owner``, ``start`` and ``end`` for each span that may contain duplicate windows."""
    key_stats = collect_key_stats(
        texts,
        lambda batches: (
            (anchor, _owner_rank(doc, pos))
            for anchor, doc, pos in _extract_anchors(batches, window_size)
        ),
    )
    padding = window_size - _anchor_length(window_size)

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, doc, pos in coalesce_batches(
            _extract_anchors(batches, window_size), RECORDS_PER_BUCKET
        ):
            yield from _ANCHOR_LAYOUT.pack(
                key_stats.bucket(anchor, doc), anchor, doc, pos
            ).to_batches()

    def assign_owners(bucket: pa.Table) -> pa.Table:
        anchor, doc, pos = _ANCHOR_LAYOUT.unpack(bucket)
        order = np.argsort(anchor)
        anchor = anchor[order]
        doc = doc[order]
        pos = pos[order]
        starts, counts = find_runs(anchor)
        owners = np.minimum.reduceat(_owner_rank(doc, pos), starts)
        is_hot_key, stats_idx = search_sorted(key_stats.keys, anchor[starts])
        owners[is_hot_key] = key_stats.least[stats_idx]
        is_shared = np.repeat(
            is_hot_key
            | (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)),
            counts,
        )
        doc = doc[is_shared]
        return _SHARED_ANCHOR_LAYOUT.pack(
            mix64(doc) % key_stats.buckets,
            doc,
            np.repeat(owners, counts)[is_shared],
            pos[is_shared],
        )

    def merge_adjacent_anchors(bucket: pa.Table) -> pa.Table:
        doc, owner, pos = _SHARED_ANCHOR_LAYOUT.unpack(bucket)
        order = np.lexsort((pos, owner, doc))
        doc = doc[order]
        owner = owner[order]
        pos = pos[order].astype(np.int64)
        run_starts, run_lengths = find_runs(
            doc, owner, np.cumsum(np.diff(pos, prepend=0) > window_size + padding)
        )
        starts = np.maximum(pos[run_starts] - padding, 0)
        ends = pos[run_starts + run_lengths - 1] + window_size
        return pa.table(
            {
                "doc": doc[run_starts],
                "owner": owner[run_starts],
                "start": starts,
                "end": ends,
            }
        )

    shared_anchors = (
        texts.mapInArrow(bucket_by_anchor, _ANCHOR_LAYOUT.schema)
        .groupBy("bucket")
        .applyInArrow(assign_owners, _SHARED_ANCHOR_LAYOUT.schema)
    )
    return shared_anchors.groupBy("bucket").applyInArrow(
        merge_adjacent_anchors, "doc long, owner long, start long, end long"
    )


def _split_long_spans(
    spans: DataFrame, windows_per_part: int, window_size: int
) -> DataFrame:
    """Split long spans into parts that overlap by ``window_size - 1`` bytes, so every window is intact in one part."""
    last_start = greatest("start", col("end") - window_size)
    parts = spans.withColumn(
        "start", explode(sequence("start", last_start, lit(windows_per_part)))
    )
    return parts.withColumn(
        "end", least("end", col("start") + windows_per_part + window_size - 1)
    )


def _assign_shards(spans: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign spans to shards. Small owners share shards; large ones are salted across dedicated negative shard ids."""
    total_bytes = F.sum(col("end") - col("start"))
    num_shards = bucket_count(
        spans, spans.agg(total_bytes).first()[0] or 0, shard_bytes
    )
    large_owners = (
        spans.groupBy("owner")
        .agg(ceil(total_bytes / shard_bytes).alias("parts"))
        .filter("parts > 1")
    )
    salted_shard = xxhash64("owner", pmod(xxhash64("doc", "start"), "parts")).bitwiseOR(
        lit(-(2**63))
    )
    shard = when(isnull("parts"), pmod("owner", lit(num_shards))).otherwise(
        salted_shard
    )
    return lookup_join(spans, large_owners, "owner", "left").select(
        "doc", "start", "end", shard.alias("shard")
    )


def _extract_span_bytes(
    texts: DataFrame, spans: DataFrame, window_size: int
) -> DataFrame:
    spans_by_doc = spans.groupBy("doc").agg(
        collect_list(struct("shard", "start", "end")).alias("stretches")
    )
    exploded = texts.join(spans_by_doc, "doc").select(
        "doc", "version", "data", inline("stretches")
    )
    fragment = substring("data", col("start") + 1, col("end") - col("start"))
    return exploded.select(
        "shard", "doc", "version", "start", fragment.alias("piece")
    ).filter(F.length("piece") >= window_size)


class _Shard:
    """A shard's distinct text fragments concatenated into one buffer, with its windows grouped by content."""

    def __init__(self, fragments: pa.Table, window_size: int):
        # Sort so the earliest of any identical fragments comes first and the layout is deterministic on task retry.
        fragments = fragments.sort_by(
            [(name, "ascending") for name in ("doc", "version", "start", "piece")]
        )
        self._window = window_size
        self._doc, self._version, self._start = columns(
            fragments, "doc", "version", "start"
        )
        encoded = fragments["piece"].combine_chunks().dictionary_encode()
        self._kind = encoded.indices.to_numpy()
        self._first_row = np.unique(self._kind, return_index=True)[1]
        self._text, self._offsets = flatten_binary(encoded.dictionary)

        suffixes = suffix_array(self._text)
        group_ids = np.cumsum(
            (permuted_lcp_array(self._text, suffixes) < window_size)[suffixes],
            dtype=np.int32,
        )
        fragment_idx = segment_indices(np.diff(self._offsets)).astype(np.int32)[
            suffixes
        ]
        is_window = suffixes + window_size <= self._offsets[fragment_idx + 1]
        self._places, self._holders = (
            suffixes[is_window],
            self._doc[self._first_row][fragment_idx[is_window]],
        )
        self._groups, self._sizes = find_runs(group_ids[is_window])
        self._earliest = np.minimum.reduceat(self._holders, self._groups)

    def distinct_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes, earliest document id and one representative offset of each distinct window."""
        positions = self._places[self._groups]
        order = np.argsort(positions)
        windows = np.lib.stride_tricks.sliding_window_view(self._text, self._window)[
            positions[order]
        ]
        return windows, self._earliest[order], positions[order]

    def window_hashes(self, places: np.ndarray) -> np.ndarray:
        """Return the hash of the full window starting at each offset in ``places``."""
        return _rolling_reduce(
            self._text.astype(np.uint32), self._window, _combine_hashes
        )[places]

    def repeated_spans(self, cross_shard_positions: np.ndarray) -> pa.Table:
        """Return the spans to remove, given the offsets of windows found in an earlier document in another shard."""
        is_cross_shard = np.zeros(len(self._text), bool)
        is_cross_shard[cross_shard_positions] = True
        in_cross_shard_group = np.repeat(
            np.logical_or.reduceat(is_cross_shard[self._places], self._groups),
            self._sizes,
        )
        dup_positions = np.sort(
            self._places[
                in_cross_shard_group
                | (self._holders > np.repeat(self._earliest, self._sizes))
            ]
        )
        fragment_idx = np.searchsorted(self._offsets, dup_positions, "right") - 1
        run_starts, run_lengths = find_runs(
            fragment_idx, dup_positions - np.arange(len(dup_positions))
        )
        fragment_idx, begins, lengths = (
            fragment_idx[run_starts],
            dup_positions[run_starts] - self._offsets[fragment_idx[run_starts]],
            run_lengths + self._window - 1,
        )

        # Fragments duplicated from an earlier document are removed in full. The rest are joined to their matched spans.
        is_duplicate = self._doc > self._doc[self._first_row][self._kind]
        rows = pa.table(
            {
                "doc": self._doc,
                "version": self._version,
                "start": self._start,
                "kind": self._kind,
            }
        )
        matches = pa.table(
            {"kind": fragment_idx.astype(np.int32), "begin": begins, "length": lengths}
        )
        joined = rows.filter(~is_duplicate).join(
            matches, "kind", join_type="inner", use_threads=False
        )
        doc, version, start, begin, length = columns(
            joined, "doc", "version", "start", "begin", "length"
        )
        start = np.r_[start + begin, self._start[is_duplicate]]
        end = start + np.r_[length, np.diff(self._offsets)[self._kind[is_duplicate]]]
        doc = np.r_[doc, self._doc[is_duplicate]]
        version = np.r_[version, self._version[is_duplicate]]
        return pa.table({"doc": doc, "version": version, "start": start, "end": end})


def _find_cross_shard_duplicates(
    salted_fragments: DataFrame, window_size: int
) -> DataFrame:
    """For each salted shard, return the offsets of windows found in an earlier document in another salted shard."""
    window_layout = RecordLayout(
        content=f"S{window_size}", doc="i8", shard="i8", place="i4"
    )
    total_bytes = salted_fragments.agg(F.sum(F.length("piece"))).first()[0] or 0
    num_buckets = bucket_count(
        salted_fragments, total_bytes * window_size, 16 * RECORDS_PER_BUCKET
    )

    def emit_distinct_windows(fragments: pa.Table) -> pa.Table:
        shard = _Shard(fragments, window_size)
        windows, doc, pos = shard.distinct_windows()
        content = windows.view(f"S{window_size}").ravel()
        shard_id = np.full(len(doc), fragments["shard"][0].as_py())
        return window_layout.pack(
            mix64(shard.window_hashes(pos)) % num_buckets, content, doc, shard_id, pos
        )

    def find_duplicate_windows(bucket: pa.Table) -> pa.Table:
        content, doc, shard_id, pos = window_layout.unpack(bucket)
        values = pa.Array.from_buffers(
            pa.binary(window_size), len(content), [None, pa.py_buffer(content)]
        )
        group_ids = values.dictionary_encode().indices.to_numpy()
        earliest_doc = np.full(len(doc), np.iinfo(np.int64).max)
        np.minimum.at(earliest_doc, group_ids, doc)
        is_duplicate = doc > earliest_doc[group_ids]
        return _DUPLICATE_WINDOW_LAYOUT.pack(shard_id[is_duplicate], pos[is_duplicate])

    shard_windows = salted_fragments.groupBy("shard").applyInArrow(
        emit_distinct_windows, window_layout.schema
    )
    return shard_windows.groupBy("bucket").applyInArrow(
        find_duplicate_windows, _DUPLICATE_WINDOW_LAYOUT.schema
    )


def _find_repeated_spans(fragments: DataFrame, window_size: int) -> DataFrame:
    def search_shard(shard: pa.Table, cross_shard_dups: pa.Table) -> pa.Table:
        return _Shard(shard, window_size).repeated_spans(
            *_DUPLICATE_WINDOW_LAYOUT.unpack(cross_shard_dups)
        )

    cross_shard_dups = _find_cross_shard_duplicates(
        fragments.filter("shard < 0"), window_size
    )
    return (
        fragments.groupBy("shard")
        .cogroup(cross_shard_dups.groupBy("bucket"))
        .applyInArrow(search_shard, _SPAN_SCHEMA)
    )
