import random

import pytest

from ledgerloom.llm import jaccard
from ledgerloom.llm.jaccard import choose_size_boundary, jaccard_groups
from ledgerloom.llm.jobs import near_duplicate_groups
from tests.llm.corpus import make_corpus_with_duplicates, documents, brute_force_jaccard
from tests.support import assert_rows_equal, make_df, read_rows


@pytest.mark.parametrize(
    "width, threshold, boundary, block",
    [(3, "0.9", None, 1024), (5, "0.8", 24, 16), (1, "0.6", 10**6, 40)],
)
def test_finds_each_similar_pair_once_for_any_size_boundary(
    spark, width, threshold, boundary, block
):
    rows = make_corpus_with_duplicates(width, 120, 150)
    docs_df = documents(spark, rows)
    result_df = jaccard_groups(
        docs_df, width, float(threshold), size_boundary=boundary, sets_per_block=block
    )
    assert_rows_equal(result_df, brute_force_jaccard(rows, width, threshold))


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_near_duplicates(seed, text, edit_counts):
    """Return one edited copy per entry in ``edit_counts``. Only two replacement words are used, so copies share some edits."""
    rng, words = random.Random(seed), text.split()
    edits_per_copy = (
        {
            position: rng.choice("xy")
            for position in rng.sample(range(len(words)), count)
        }
        for count in edit_counts
    )
    return [
        " ".join(edits.get(position, word) for position, word in enumerate(words))
        for edits in edits_per_copy
    ]


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(tile, similarity):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard, "_compare_tile", fail_on_compare)
    rows = list(
        enumerate(make_near_duplicates(0, make_numbered_words(0, 200), [2] * 3000))
    )
    assert_rows_equal(
        jaccard_groups(documents(spark, rows)),
        [(doc_id, 196, 0, 2999) for doc_id, _ in rows],
    )


def test_counts_each_pair_once_across_overlapping_cliques_and_outliers(spark):
    texts = [
        text
        for start in (0, 14, 500)
        for text in make_near_duplicates(
            start, make_numbered_words(start, start + 150), [0, 1, 1, 2, 3, 5] * 25
        )
    ]
    rows = list(zip(random.Random(0).sample(range(-200, 800), len(texts)), texts))
    assert_rows_equal(
        jaccard_groups(documents(spark, rows), sets_per_block=24),
        brute_force_jaccard(rows, 5, "0.8"),
    )


def test_documents_differing_only_in_unique_tokens(spark):
    similar_rows = [
        (doc_id, f"{make_numbered_words(0, 18)} a{doc_id}") for doc_id in (1, 2, 3)
    ]
    dissimilar_rows = [
        (doc_id, f"{make_numbered_words(100, 117)} a{doc_id} b{doc_id} c{doc_id}")
        for doc_id in (4, 5)
    ]
    transitive_rows = [
        (doc_id, f"{make_numbered_words(200, 217)} a{doc_id} b{doc_id} c{doc_id}")
        for doc_id in (6, 7)
    ] + [(8, make_numbered_words(200, 217))]
    expected = [
        (1, 19, 1, 2),
        (2, 19, 1, 2),
        (3, 19, 1, 2),
        (4, 20, 4, 0),
        (5, 20, 5, 0),
    ]
    expected += [(6, 20, 6, 1), (7, 20, 6, 1), (8, 17, 6, 2)]
    assert_rows_equal(
        jaccard_groups(
            documents(spark, similar_rows + dissimilar_rows + transitive_rows), 1
        ),
        expected,
    )


def test_edge_cases_and_inclusive_threshold(spark):
    rows = [
        (1, make_numbered_words(0, 12)),
        (2, make_numbered_words(0, 11)),
        (3, make_numbered_words(0, 10)),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, "Two words"),
        (8, "two\vWORDS "),
        (8, "two\vWORDS "),
        (9, "two"),
        (10, "É"),
        (11, "é"),
        (None, "two"),
        (12, make_numbered_words(100, 60_100)),
        (13, make_numbered_words(1100, 60_100)),
        (14, "again and " * 70_000),
        (14, "again and again once more"),
    ]
    expected = [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 0, 6, 0),
        (7, 1, 7, 1),
    ]
    expected += [
        (8, 1, 7, 1),
        (9, 1, 9, 0),
        (10, 1, 10, 0),
        (11, 1, 11, 0),
        (12, 59_998, 12, 1),
        (13, 58_998, 12, 1),
    ]
    expected += [(14, 4, 14, 0)]
    assert_rows_equal(jaccard_groups(documents(spark, rows), 3, 0.9), expected)


def test_empty_input(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_size_boundary_uses_subset_enumeration_only_when_cheaper(spark):
    rows = [(10, [0] * 3, 50.0), (40, [0] * 6, 16.0), (400, [0] * 42, 100.0)]
    assert (
        choose_size_boundary(
            make_df(spark, rows, "size long, prefix array<long>, scan_cost double")
        )
        == 40
    )


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    assert_rows_equal(
        near_duplicate_groups(spark, small_data), brute_force_jaccard(rows, 3, "0.9")
    )
