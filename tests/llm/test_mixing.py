import random
from collections import Counter

import pytest

from ledgerloom.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    repeat_rows,
    water_fill,
)
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "budget, targets",
    [(200, [3, 63, 134, 0]), (6, [2, 2, 2, 0]), (10**6, [3, 63, 3000, 0])],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, targets
):
    rows = [("a", 1, 1.0), ("b", 21, 1.0), ("c", 1000, 1.0), ("d", 50, None)]
    sources_df = make_df(spark, rows, "source string, source_size long, weight double")
    assert_rows_equal(
        water_fill(sources_df, budget, 3).select("source", "target"),
        zip("abcd", map(float, targets)),
    )


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice(["hot"] * 8 + ["b", "b", None]))
        for doc_id in range(900)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    weight_fn = named_weights({"hot": 1, "b": 1, None: 5})
    plan_rows = plan_mix(docs_df, weight_fn, docs_per_slice=16).collect()
    sampled_sizes = Counter()
    targets = {row.source: row.target for row in plan_rows}
    for row in plan_rows:
        sampled_sizes[row.source] += row.taken
        assert row.repeats <= 3 and abs(row.repeats - row.target / row.source_size) < 1
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))

    def get_repeat_counts(**options):
        return dict(
            plan_mix(docs_df.repartition(5), weight_fn, **options)
            .select("doc_id", "repeats")
            .collect()
        )

    assert (
        get_repeat_counts()
        == {row.doc_id: row.repeats for row in plan_rows}
        != get_repeat_counts(seed=1)
    )


def test_edge_cases(spark):
    rows = [
        (1, "x " * 100_000, "B"),
        (2, None, "a"),
        (3, "", "a"),
        *[(4, "x y", None)] * 2,
        (None, "z", None),
    ]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), cyclic_weights([1, 2, 3]))
    expected = [
        (1, 100_000, 100_000, 99_990.0, 100_000),
        (2, 0, 0, 0.0, 0),
        (3, 0, 0, 0.0, 0),
    ]
    expected += [(4, 2, 5, 15.0, 6), (4, 2, 5, 15.0, 6), (None, 1, 5, 15.0, 3)]
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target", "taken"), expected
    )
    expected_epochs = [(1, 1)] + [
        (doc_id, epoch) for doc_id in (4, 4, None) for epoch in (1, 2, 3)
    ]
    assert_rows_equal(repeat_rows(plan_df).select("doc_id", "epoch"), expected_epochs)


def test_empty_input(spark):
    assert plan_mix(documents(spark, [], SCHEMA), cyclic_weights([1])).collect() == []
