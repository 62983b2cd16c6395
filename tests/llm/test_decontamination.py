import random

import pytest

from ledgerloom.llm.decontamination import find_contamination, winnow
from tests.llm.corpus import brute_force_contamination, documents, generate_words
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "hit_spans", "item_ids"]


@pytest.mark.parametrize("item_lengths", [[10, 11, 30], [1, 2, 3, 5, 9, 12]])
def test_finds_all_shared_ngrams(spark, item_lengths):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 4) + ["Été", "été", "a-b"]
    items = [
        (item_id, " ".join(rng.choices(vocabulary, k=rng.choice(item_lengths))))
        for item_id in range(14)
    ]

    def generate_passage():
        words = rng.choice(items)[1].upper().replace("ÉTÉ", "été").split()
        excerpt = words[rng.randint(0, 3) :][: rng.randint(5, 14)]
        return excerpt + rng.choices(vocabulary, k=rng.randint(0, 9))

    rows = [
        (
            doc_id,
            ", ".join(word for _ in range(doc_id % 4) for word in generate_passage()),
        )
        for doc_id in range(300)
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    expected = brute_force_contamination(rows, items, 10)
    assert any(row[2] for row in expected)
    assert_rows_equal(result_df.select(RESULT_COLUMNS), expected)


def test_edge_cases(spark):
    ten_words = "one two three four five six seven eight nine ten"
    items = [
        (10, ten_words),
        (10, ten_words),
        (9, f"zero {ten_words}"),
        (None, "la " * 10),
        (1, None),
        (2, "?!"),
    ]
    rows = [
        (1, f"{ten_words.title()}!"),
        (1, ten_words[4:]),
        (None, ten_words),
        (2, None),
        (3, ""),
        (4, "la " * 40_000),
    ]
    rows += [(5, ten_words), (5, ten_words)]
    result_df = find_contamination(
        documents(spark, rows).withColumnRenamed("scan", "n_hit"),
        make_df(spark, items, ITEMS_SCHEMA),
    )
    full_match = (10, 10, [(0, 10)], ["10", "9"], True)
    expected = [
        (1, *full_match),
        (None, *full_match),
        (5, *full_match),
        (5, *full_match),
        (4, 40_000, 40_000, [(0, 40_000)], [], True),
    ]
    expected += [
        (1, 9, 0, [], [], False),
        (2, 0, 0, [], [], False),
        (3, 0, 0, [], [], False),
    ]
    assert_rows_equal(result_df.select(*RESULT_COLUMNS, "contaminated"), expected)


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            documents(spark, [(1, "a")]), make_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_winnowing_selects_sparse_fingerprints_covering_every_window(spark):
    words_df = make_df(
        spark, [(generate_words(random.Random(0), 3000),)], "words array<string>"
    )
    positions = sorted(
        row.place for row in winnow(words_df, 5, 6).select("place").collect()
    )
    assert len(positions) < 1000
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 2996])
        )
        <= 6
    )
