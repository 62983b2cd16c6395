"""Test hierarchy, graph and fuzzy key matching operators against brute-force implementations."""

import random
from collections import Counter

import pytest

from ledgerloom import operators as ops
from tests.support import assert_rows_equal, edit_distance, make_df, settings


def make_random_hierarchy(seed, size=150):
    """Build a random node-to-parent map with long chains, roots, missing parents, and cycles with subtrees."""
    rng = random.Random(seed)
    nodes = rng.sample(range(-size, size), size)
    return {
        node: rng.choices(
            [nodes[n - 1], rng.choice(nodes), None, 10**9], [40, 8, 1, 1]
        )[0]
        for n, node in enumerate(nodes)
    }


def make_chain(length, root_parent, start=0):
    return {start + n: start + n - 1 if n else root_parent for n in range(length)}


HIERARCHIES = {
    "empty": {},
    "own parent": {1: 1, 2: None},
    "chains at a power of two": make_chain(8, None)
    | make_chain(8, 999, 100)
    | make_chain(7, 999, 200)
    | make_chain(9, None, 300),
    "long broken chain": make_chain(33, 999) | {50: 51, 51: 50},
    "loops": make_chain(16, 15) | make_chain(3, 102, 100) | make_chain(2, 201, 200),
    "least node far below a loop": make_chain(4, 103, 100)
    | {n: n + 1 for n in range(89, 100)},
    "tangle": make_random_hierarchy(1),
    "another tangle": make_random_hierarchy(2),
}


def walk(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, "loop" if node in path else "top" if node is None else "broken"


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_chains(spark, parents):
    expected = []
    for node in parents:
        path, outcome = walk(parents, node)
        expected.append(
            (
                node,
                outcome,
                *(
                    (None, None)
                    if outcome == "loop"
                    else (len(path) - 1, path[::-1][:3])
                ),
            )
        )
    assert_rows_equal(
        ops.trace_chains(
            make_df(spark, parents.items(), "node long, parent long"), levels=2
        ),
        expected,
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals(spark, parents):
    sizes, weights = Counter(), Counter()
    for node in parents:
        for ancestor in walk(parents, node)[0]:
            sizes[ancestor] += 1
            weights[ancestor] += node
    edges_df = make_df(spark, parents.items(), "node long, parent long").selectExpr(
        "*", "1L AS size", "node AS weight"
    )
    assert_rows_equal(
        ops.subtree_totals(edges_df, ["size", "weight"]),
        [(n, sizes[n], weights[n]) for n in parents],
    )


def test_hierarchies_too_large_to_broadcast(spark):
    parents = (
        make_chain(3, None)
        | make_chain(2, 101, 100)
        | dict.fromkeys(range(200, 230), 1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        test_chains(spark, parents)
        test_subtree_totals(spark, parents)


@pytest.mark.parametrize("size, resting_links", [(0, 0), (300, 0), (300, 1000)])
def test_connected_components(spark, size, resting_links):
    rng = random.Random(size)
    nodes = rng.sample(range(1000), size)
    edges = (
        list(zip(nodes[:80], nodes[1:80]))
        + [(nodes[100], node) for node in nodes[100:160]] * 2
    )
    edges += [tuple(rng.choices(nodes[160:], k=2)) for _ in range(size // 3)] + [
        (None, 5),
        (7, 7),
    ]
    component_ids = {node: node for edge in edges for node in edge if None not in edge}
    for _ in nodes:
        for src, dst in filter(lambda edge: None not in edge, edges):
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    expected = [
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    ]
    assert_rows_equal(
        ops.connected_components(
            make_df(spark, edges, "a int, b int"), "a", "b", resting_links
        ),
        expected,
    )


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_similar_keys_finds_all_matches_regardless_of_skew(spark, crowd):
    rng = random.Random(3)

    def add_typos(key):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(key) + 1)
            key = (
                key[:position]
                + rng.choice(["", *"abé𠮷"])
                + key[position + rng.randrange(2) :]
            )
        return key

    base_keys = [
        "".join(rng.choices("abcdé𠮷", k=length)) for length in (1, 3, 6, 8, 9, 11, 14)
    ] + ["abholdingslimited"]
    left_keys, right_keys = (
        {add_typos(base_key) for base_key in base_keys for _ in range(30)}
        for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left_keys
        for b in right_keys
        if (distance := edit_distance(a, b)) in (1, 2)
    ]
    input_dfs = (
        make_df(spark, [(key,) for key in keys], "key string")
        for keys in (left_keys, right_keys)
    )
    assert_rows_equal(ops.similar_keys(*input_dfs, crowd=crowd), expected)
