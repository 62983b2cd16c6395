import hashlib

import pytest

from ledgerloom.llm import repeats
from ledgerloom.llm.jobs import repeated_passages
from ledgerloom.llm.repeats import remove_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_corpus_with_duplicates,
    documents,
    brute_force_repeats,
)
from tests.support import assert_rows_equal, read_rows

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]
PASSAGE = "the quick brown fox jumps over the lazy dog, twice"


@pytest.mark.parametrize(
    "min_bytes, shard_bytes", [(50, 1 << 20), (50, 1500), (7, 9000), (1, 1 << 20)]
)
def test_finds_all_repeats_for_any_shard_size(spark, min_bytes, shard_bytes):
    rows = make_corpus_with_duplicates(min_bytes, 80, 150)
    result_df = remove_repeats(
        documents(spark, rows), min_bytes, shard_bytes=shard_bytes
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_repeats(rows, min_bytes)
    )


def test_edge_cases(spark):
    assert len(PASSAGE) == 50
    rows = [
        (1, f"{PASSAGE}é and again {PASSAGE}"),
        (2, f"A{PASSAGE}è!"),
        (3, PASSAGE[:49]),
        (4, PASSAGE[49:]),
        (5, None),
        (6, ""),
        (None, PASSAGE),
        (7, PASSAGE),
        (7, PASSAGE),
        (7, PASSAGE.upper()),
        (8, "ab" * 150_000),
        (9, "ba" * 150_000 + "end"),
    ]
    result_rows = remove_repeats(
        documents(spark, rows).withColumnRenamed("scan", "n_bytes"), shard_bytes=100_000
    ).collect()
    assert_rows_equal(
        [[row[name] for name in RESULT_COLUMNS] for row in result_rows],
        brute_force_repeats(rows, 50),
    )
    texts = {
        row.doc_id: row.kept_text for row in result_rows if row.doc_id not in (7, 8)
    }
    assert texts == {
        1: rows[0][1],
        2: "A!",
        3: PASSAGE[:49],
        4: "e",
        5: None,
        6: "",
        None: PASSAGE,
        9: "end",
    }
    assert all(
        row[name] == name
        for row in result_rows
        for name in CONFLICTING_COLUMNS
        if name != "scan"
    )


def test_repeat_longer_than_shard_is_split_into_chunks(spark, monkeypatch):
    materialized_dfs = {}
    original_settle = repeats.settle
    monkeypatch.setattr(
        repeats,
        "settle",
        lambda df, label: materialized_dfs.setdefault(
            label, original_settle(df, label)
        ),
    )
    rows = [(1, "abc" * 9000), (2, "bca" * 4000 + "!" + "bca" * 7000)]
    result_df = remove_repeats(documents(spark, rows), shard_bytes=2000)
    assert_rows_equal(result_df.select(RESULT_COLUMNS), brute_force_repeats(rows, 50))
    assert (
        materialized_dfs["pieces"].selectExpr("max(length(piece))").first()[0] == 2049
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_repeats(
            rows, 50
        )
    ]
    assert_rows_equal(repeated_passages(spark, small_data), expected)
