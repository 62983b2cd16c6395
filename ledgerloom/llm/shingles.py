"""Build each document's set of word shingles, ordered from rarest to most common using exact corpus counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    search_sorted,
    coalesce_batches,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches,
)
from ledgerloom.llm.buckets import (
    IDS,
    RECORDS_PER_BUCKET,
    KeyStats,
    RecordLayout,
    collect_key_stats,
)
from ledgerloom.llm.words import TEXT_BYTES_PER_BATCH, split_words, unspaced

# The bucket id also distinguishes shingles, so 48 hash bits are enough within a bucket. Negative buckets contain no
# shingles; instead, ``high`` stores each document's shingle count, including duplicates.
_OCCURRENCE_LAYOUT = RecordLayout(high="u4", low="u2", doc=IDS)
# From this stage on, a shared shingle is identified by its ``origin`` bucket and its id within that bucket, and its
# document frequency is stored as a log-scale ``level``. The id is split into halves because the upper half compresses
# very well. Shingles unique to one document are not shuffled further: level-0 records sum to the set size instead
# (total occurrences minus duplicates).
_COUNTED_LAYOUT = RecordLayout(doc=IDS, origin="i4", upper="i2", lower="u2", level="u1")
_LEVELS_PER_DOUBLING = 6
_SET_SCHEMA = "doc long, size long, digest binary, shared array<long>, uses array<long>"


def _hash_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shingle's 64-bit hash and document id. A text with 1 to ``width`` words produces a single shingle."""
    for batch in split_batches(batches, "data", TEXT_BYTES_PER_BATCH):
        words = split_words(batch["data"].to_pylist(), unspaced)
        word_hashes = words.hashes()
        offsets = lengths_to_offsets(words.counts)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        starts = concat_ranges(offsets[:-1], counts)
        ends = np.repeat(offsets[1:], counts)
        hashes = word_hashes[starts]
        for step in range(1, width):
            hashes = mix64(hashes) + word_hashes.take(starts + step, mode="clip") * (
                starts + step < ends
            )
        yield hashes, np.repeat(batch["doc"].to_numpy(), counts)


def _assign_frequency_levels(
    shingle: np.ndarray, doc: np.ndarray, key_stats: KeyStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency level and shingle id of each occurrence in a bucket. In-document duplicates get level -1."""
    order = np.argsort(shingle, kind="stable").astype(np.int32)
    order = order[find_runs(shingle[order], doc[order])[0]]
    starts, counts = find_runs(shingle[order])
    doc_freqs = counts.astype(np.float32)
    ids = len(key_stats.keys) + np.cumsum(counts > 1, dtype=np.uint32)
    # Hot shingles are spread across all buckets, so their frequencies and ids come from the global key statistics.
    is_hot_key, stats_idx = search_sorted(key_stats.keys >> 16, shingle[order[starts]])
    doc_freqs[is_hot_key], ids[is_hot_key] = key_stats.counts[stats_idx], stats_idx
    level = np.full(len(doc), -1, np.int16)
    shingle_id = np.zeros(len(doc), np.uint32)
    level[order] = np.repeat(
        np.rint(_LEVELS_PER_DOUBLING * np.log2(doc_freqs)).clip(max=255), counts
    )
    shingle_id[order] = np.repeat(ids, counts)
    return level, shingle_id


def shingle_sets(
    texts: DataFrame, width: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return one shingle set per ``doc`` whose binary ``data`` contains at least one word.

    ``size`` is the number of distinct shingles. ``shared`` lists those that also occur in other documents, rarest
    first, and ``uses`` gives their approximate document frequencies. Sets with equal ``size`` and ``shared`` have the
    same similarity to every other set, and the same ``digest``. A document that shares less than
    ``min_shared_fraction`` of its shingles cannot reach that similarity with any other, so its lists are empty and
    its digest is null.
    """
    key_stats = collect_key_stats(texts, lambda batches: _hash_shingles(batches, width))

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingle, doc in coalesce_batches(
            _hash_shingles(batches, width), RECORDS_PER_BUCKET
        ):
            bucket = key_stats.bucket(shingle, doc)
            yield from _OCCURRENCE_LAYOUT.pack(
                bucket, shingle >> 32, shingle >> 16, doc
            ).to_batches()
            starts, counts = find_runs(doc)
            count_bucket = ~(mix64(doc[starts]) % key_stats.buckets).astype(np.int64)
            yield from _OCCURRENCE_LAYOUT.pack(
                count_bucket, counts, np.zeros_like(counts), doc[starts]
            ).to_batches()

    def count_doc_frequencies(bucket: pa.Table) -> pa.Table:
        high, low, doc = _OCCURRENCE_LAYOUT.unpack(bucket)
        origin = bucket["bucket"][0].as_py()
        if origin < 0:
            id_or_count, level = high, np.zeros_like(low)
        else:
            level, id_or_count = _assign_frequency_levels(
                high.astype(np.uint64) << 16 | low, doc, key_stats
            )
            docs_with_dups, dup_counts = np.unique(doc[level < 0], return_counts=True)
            doc = np.r_[doc[level > 0], docs_with_dups]
            id_or_count = np.r_[id_or_count[level > 0], -dup_counts]
            level = np.r_[level[level > 0], np.zeros_like(dup_counts)]
        return _COUNTED_LAYOUT.pack(
            mix64(doc) % key_stats.buckets,
            doc,
            np.full(len(doc), origin),
            id_or_count >> 16,
            id_or_count,
            level,
        )

    def build_sets(bucket: pa.Table) -> pa.Table:
        doc, origin, upper, lower, level = _COUNTED_LAYOUT.unpack(bucket)
        id_or_count = upper.astype(np.int32) << 16 | lower
        global_id = (
            np.where(id_or_count < len(key_stats.keys), 0, origin).astype(np.int64)
            << 32
            | id_or_count
        )
        order = np.lexsort((global_id, level, doc))
        doc = doc[order]
        global_id = global_id[order]
        id_or_count = id_or_count[order]
        level = level[order]
        is_shared = np.zeros(len(doc), bool)
        is_shared[find_runs(doc, level, global_id)[0]] = True
        is_shared &= level > 0

        starts, counts = find_runs(doc)
        num_shared = np.add.reduceat(is_shared, starts, dtype=np.int64)
        size = num_shared + np.add.reduceat(
            np.where(level == 0, id_or_count, -1), starts, dtype=np.int64
        )
        is_candidate = (
            num_shared * min_shared_fraction.denominator
            >= size * min_shared_fraction.numerator
        )
        keep_mask = is_shared & np.repeat(is_candidate, counts)
        global_id = global_id[keep_mask]
        offsets = lengths_to_offsets(num_shared * is_candidate)
        doc_freqs = np.rint(np.exp2(level[keep_mask] / _LEVELS_PER_DOUBLING)).astype(
            np.int64
        )
        digests = [None] * len(starts)
        for row in np.flatnonzero(is_candidate):
            shingles = global_id[offsets[row] : offsets[row + 1]]
            digests[row] = hashlib.blake2b(
                shingles, digest_size=16, salt=size[row].tobytes()
            ).digest()
        return pa.table(
            {
                "doc": doc[starts],
                "size": size,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.ListArray.from_arrays(offsets, global_id),
                "uses": pa.ListArray.from_arrays(offsets, doc_freqs),
            }
        )

    occurrences = texts.mapInArrow(bucket_by_shingle, _OCCURRENCE_LAYOUT.schema)
    frequencies = occurrences.groupBy("bucket").applyInArrow(
        count_doc_frequencies, _COUNTED_LAYOUT.schema
    )
    return frequencies.groupBy("bucket").applyInArrow(build_sets, _SET_SCHEMA)
