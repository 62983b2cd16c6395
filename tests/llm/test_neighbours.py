import math

import numpy as np
import pytest

from ledgerloom.llm.neighbours import nearest_neighbours
from tests.llm.corpus import documents
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("block_components", [1 << 21, 600])
def test_matches_brute_force_with_duplicates_and_tight_clusters(
    spark, block_components
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-3 * rng.normal(size=(100, 16))
    embeddings_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 10 < 2"),
        embeddings_df,
        block_components=block_components,
    )

    expected = []
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_id in (vec_id for vec_id in range(600) if vec_id % 10 < 2):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest_ids = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ][:5]
        expected += [
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(nearest_ids, 1)
        ]
    assert_rows_equal(result_df, expected)


def test_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    embeddings_df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        SCHEMA,
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_rows_equal(nearest_neighbours(embeddings_df, embeddings_df), expected)


def test_empty_inputs(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
