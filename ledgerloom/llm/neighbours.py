"""Exact nearest-neighbour search by cosine similarity, implemented as a block matrix join.

Queries and candidates are partitioned into blocks. Each task processes one pair of blocks, multiplying their
int8-quantized vectors tile by tile. The quantization error norms bound the difference between each product and the
true cosine, so a pair can be safely pruned if its upper bound is below the query's k-th best lower bound. The
remaining pairs are rescored in double precision and merged with one heap per query. The search is exhaustive, so
recall is 1.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerloom.llm.arrays import flatten_lists, concat_ranges

BLOCK_COMPONENTS = 1 << 21

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Candidates with the same id as the query or a different dimension are skipped. Ties go to the smaller id. A query
    returns fewer than ``k`` rows if there are too few candidates. Rows with a null id are ignored, as are vectors
    that are null, empty, all zero or contain a null or non-finite component. Duplicate ids count once, with their
    highest score. ``block_components`` is the number of vector components per block and bounds memory use per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    num_query_blocks = _block_count(queries, block_components)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _block_count(candidates, block_components), parallelism // num_query_blocks
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        blocked = df.withColumn(
            block_col, pmod(xxhash64("id"), lit(num_blocks)).cast("int")
        )
        blocked = blocked.withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return blocked.groupBy("query_block", "candidate_block")

    blocks = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).cogroup(
        group_by_block_pair(
            candidates,
            "candidate_block",
            num_candidate_blocks,
            "query_block",
            num_query_blocks,
        )
    )
    matches = blocks.applyInArrow(
        lambda left, right: _search_neighbours(left, right, k),
        "query_id long, vec_id long, score double",
    )
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _block_count(vectors: DataFrame, block_components: int) -> int:
    return -(-(vectors.agg(F.sum(size("vector"))).first()[0] or 1) // block_components)


class _QuantizedBlock:
    """A block of vectors with the same dimension, along with their unit vectors quantized to int8."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Scaling by a power of two loses no precision and prevents overflow when squaring extreme components.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
        )
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = np.abs(unit_vectors).max(axis=1) / 127
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    values, lengths = flatten_lists(table["vector"])
    ids = table["id"].to_numpy()
    return {
        dim: (
            ids[lengths == dim],
            values[np.repeat(lengths == dim, lengths)]
            .astype(np.float64)
            .reshape(-1, dim),
        )
        for dim in np.unique(lengths).tolist()
    }


def _limit_duplicates(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``limit`` smallest ids per distinct vector. Identical vectors always tie, so the rest cannot rank."""
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    rows = np.unique(np.c_[group_ids, ids], axis=0, return_index=True)[1]
    rows = rows[concat_ranges(0, np.bincount(group_ids[rows])) < limit]
    return ids[rows], vectors[rows]


def _search_neighbours(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    rows = []
    candidates_by_dim = _group_by_dimension(candidates)
    for dim, (ids, vectors) in _group_by_dimension(queries).items():
        if dim in candidates_by_dim:
            block = _QuantizedBlock(*_limit_duplicates(*candidates_by_dim[dim], k + 1))
            for start in range(0, len(ids), _TILE_QUERIES):
                query_tile = _QuantizedBlock(
                    ids[start : start + _TILE_QUERIES],
                    vectors[start : start + _TILE_QUERIES],
                )
                for query_id, heap in zip(
                    query_tile.ids.tolist(), _nearest_in_block(query_tile, block, k)
                ):
                    rows += [
                        {"query_id": query_id, "vec_id": -neg_id, "score": score}
                        for score, neg_id in heap
                    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _nearest_in_block(
    queries: _QuantizedBlock, block: _QuantizedBlock, k: int
) -> list[list[tuple[float, int]]]:
    """Return a min-heap of (score, negated id) per query, with the worst retained match at the root."""
    capacity = (
        k + len(block.ids) - len(np.unique(block.ids))
    )  # a duplicate id may occupy several heap entries
    heaps = [[] for _ in queries.ids]
    thresholds = np.full(len(heaps), -2.0)
    # Dot products of int8 codes are integers that floats represent exactly, so fast BLAS routines can be used.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    for start in range(0, len(block.ids), _TILE_CANDIDATES):
        tile = slice(start, start + _TILE_CANDIDATES)
        products = queries.codes.astype(dtype) @ block.codes[tile].astype(dtype).T
        estimates = products * np.outer(queries.scales, block.scales[tile])
        estimates[queries.ids[:, None] == block.ids[tile]] = -np.inf
        error_bounds = (
            np.outer(1 + queries.errors, 1 + block.errors[tile])
            - 1
            + _ROUNDING_TOLERANCE
        )
        if estimates.shape[1] >= capacity:
            thresholds = np.maximum(
                thresholds,
                np.partition(estimates - error_bounds, -capacity, axis=1)[:, -capacity],
            )

        for query_idx, keep_mask in enumerate(
            estimates + error_bounds >= thresholds[:, None]
        ):
            shortlist = start + np.flatnonzero(keep_mask)
            heap = heaps[query_idx]
            dots = (block.vectors[shortlist] * queries.vectors[query_idx]).sum(axis=1)
            scores = dots / (block.norms[shortlist] * queries.norms[query_idx])
            ids = block.ids[shortlist]
            for idx in np.lexsort((ids, -scores))[:capacity]:
                push = heapq.heappush if len(heap) < capacity else heapq.heappushpop
                push(heap, (float(scores[idx]), -int(ids[idx])))
            if len(heap) == capacity:
                thresholds[query_idx] = max(thresholds[query_idx], heap[0][0])
    return heaps
