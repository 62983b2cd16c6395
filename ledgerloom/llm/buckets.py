"""Hash bucketing for billions of small records, such as one per word.

One Spark row per record would be mostly overhead, so each task packs its records into one row per bucket, and
``groupBy("bucket")`` passes each complete bucket to NumPy. The bucket count scales with the data to keep bucket
size stable. Hot keys that would overfill a bucket are detected up front and salted across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerloom.llm.arrays import (
    binary_array,
    columns,
    search_sorted,
    flatten_binary,
    coalesce_batches,
    mix64,
    release_memory,
    find_runs,
)
from ledgerloom.llm.frames import corpus_settings

RECORDS_PER_BUCKET = 1 << 20

# A task reports a key as frequent if it occurs at least this many times in one bucket-sized batch of records.
_FREQUENT_KEY_THRESHOLD = 32
# Only the most frequent reported keys are salted. Any other key accounts for at most about 1 in 20,000 records.
_MAX_FREQUENT_KEYS = 1 << 16

# Field type for delta-encoded 64-bit ids, where consecutive values are usually close together.
IDS = "ids"


def _pack_ids(ids: np.ndarray) -> bytes:
    """Encode ids as a 4-byte count followed by their byte-shuffled, zstd-compressed deltas."""
    byte_planes = np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T
    return len(ids).to_bytes(4) + pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _unpack_ids(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed[4:], 8 * int.from_bytes(packed[:4]), "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.ravel().view(np.int64).cumsum()


def _pack_field(
    values: np.ndarray, field_type: str, order: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    if field_type == IDS:
        return pa.array(
            [_pack_ids(values[order[start:end]]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
    return binary_array(values.astype(field_type, copy=False)[order], offsets)


def _unpack_field(packed: pa.ChunkedArray, field_type: str) -> np.ndarray:
    if field_type == IDS:
        return np.concatenate(
            [np.zeros(0, np.int64), *map(_unpack_ids, packed.to_pylist())]
        )
    return np.require(
        flatten_binary(packed)[0].view(field_type), requirements=["ALIGNED"]
    )


class RecordLayout:
    """Schema of packed records, mapping each field name to a NumPy dtype or :data:`IDS`."""

    def __init__(self, **fields: str):
        self._fields = fields
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in fields)])

    def pack(self, bucket_ids: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Pack records into one row per bucket. The sort is stable so that repeated document ids compress well."""
        bucket_ids_u16 = bucket_ids.astype(np.uint16)
        order = np.argsort(
            (
                bucket_ids_u16
                if np.array_equal(bucket_ids_u16, bucket_ids)
                else bucket_ids
            ),
            kind="stable",
        )
        starts, _ = find_runs(bucket_ids[order])
        offsets = np.r_[starts, len(order)]
        packed = {
            name: _pack_field(column, field_type, order, offsets)
            for (name, field_type), column in zip(
                self._fields.items(), values, strict=True
            )
        }
        return pa.table(
            {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
        )

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack bucket rows into one array per field."""
        release_memory()
        return [
            _unpack_field(table[name], field_type)
            for name, field_type in self._fields.items()
        ]


class KeyStats(NamedTuple):
    """The required bucket count, and the sorted frequent keys with their statistics."""

    buckets: int
    keys: np.ndarray
    counts: np.ndarray  # lower bound on the number of records with each key
    least: np.ndarray  # minimum value among the counted records

    def bucket(self, record_keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Assign each record to a bucket by key hash, adding ``salt`` to frequent keys to avoid skew."""
        is_frequent, _ = search_sorted(self.keys, record_keys)
        salted_keys = record_keys.copy()
        salted_keys[is_frequent] += mix64(salt[is_frequent])
        return mix64(salted_keys) % self.buckets


def bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, with a minimum of one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // bucket_size)
    )


def collect_key_stats(
    df: DataFrame,
    extract_records: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
) -> KeyStats:
    """Count the (key, value) records that ``extract_records`` yields from ``df``. This only affects partitioning."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_keys, record_values in coalesce_batches(
            extract_records(batches), RECORDS_PER_BUCKET
        ):
            keys, counts = np.unique(record_keys, return_counts=True)
            keys = keys[counts >= _FREQUENT_KEY_THRESHOLD]
            counts = counts[counts >= _FREQUENT_KEY_THRESHOLD]
            is_frequent, key_indices = search_sorted(keys, record_keys)
            min_values = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(min_values, key_indices, record_values[is_frequent])
            yield pa.record_batch(
                {"key": keys.view(np.int64), "count": counts, "least": min_values}
            )
            yield pa.record_batch(
                {
                    "key": pa.nulls(1, pa.int64()),
                    "count": [len(record_keys)],
                    "least": [0],
                }
            )

    # The null key carries the total record count, so it sorts first.
    grouped_counts = df.mapInArrow(
        count_keys, "key long, count long, least long"
    ).groupBy("key")
    totals_df = grouped_counts.agg(
        F.sum("count").alias("count"), F.min("least").alias("least")
    )
    with corpus_settings(df.sparkSession):
        top_keys = (
            totals_df.orderBy(desc("count"), "key")
            .limit(_MAX_FREQUENT_KEYS + 1)
            .toArrow()
        )
    keys, counts, min_values = columns(top_keys[1:], "key", "count", "least")
    order = np.argsort(keys.view(np.uint64))
    num_buckets = bucket_count(
        df, sum(top_keys["count"][:1].to_pylist()), RECORDS_PER_BUCKET
    )
    return KeyStats(
        num_buckets, keys.view(np.uint64)[order], counts[order], min_values[order]
    )
