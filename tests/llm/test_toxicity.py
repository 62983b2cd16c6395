import random
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.jobs import toxicity_scores
from ledgerloom.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.corpus import documents, generate_words
from tests.support import make_df, read_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# These toxic words are synthetic.
TOXIC_WORDS = ["zorxy", "zorxish", "zorxed", "quuzz"]
BENIGN_WORDS = generate_words(random.Random(0), 300)


def brute_force_maximal_segments(scores, lo, hi):
    """Find maximal segments by definition: pick the highest-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (start, end) for start in range(lo, hi) for end in range(start + 1, hi + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (start, end - 1, sum(scores[start:end]))
    return [
        *brute_force_maximal_segments(scores, lo, start),
        best_segment,
        *brute_force_maximal_segments(scores, end, hi),
    ]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    segments = [
        (positive_indices[first], positive_indices[last], score)
        for first, last, score in segments
    ]
    assert segments == brute_force_maximal_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = rng.choices(BENIGN_WORDS, k=60) + rng.choices(
            TOXIC_WORDS, k=3 * (doc_id % 5 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*rows, rows[0], (401, None), (None, "x")]),
        documents(spark, labels, LABELS_SCHEMA),
    )


def test_finds_toxic_passages_anywhere_in_long_document(spark, model):
    filler = " ".join(BENIGN_WORDS * 200)
    text = f"Über {filler} ZORXY {BENIGN_WORDS[0]} quuzz, zorxed. {filler} quuzz zorxing quuzz"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    passages = [text[span.start : span.end] for span in row.toxic_passages]
    assert passages == [f"ZORXY {BENIGN_WORDS[0]} quuzz, zorxed", "quuzz zorxing quuzz"]
    assert row.toxicity > 0.9 and all(
        span.p_value < 0.05 for span in row.toxic_passages
    )


def test_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, " ".join(BENIGN_WORDS)),
        (None, "zorxy quuzz"),
        *[(5, "zorxy quuzz")] * 2,
    ]
    scored_rows = score_toxicity(
        documents(spark, rows).withColumnRenamed("key", "toxicity"), model
    ).collect()
    [benign_score], [toxic_score] = (
        {row.toxicity for row in scored_rows if row.doc_id in doc_ids}
        for doc_ids in ((1, 2, 3, 4), (None, 5))
    )
    assert len(scored_rows) == 7 and 0 < benign_score < 0.1 and 0.9 < toxic_score <= 1


def test_empty_inputs(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    untrained_model = fit_toxicity(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "zorxy")]), untrained_model)
        .first()
        .toxicity
        < 0.5
    )


def test_predictions_agree_with_labels_on_held_out_sample_data(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row for row in read_rows(dataset_dir, "labels")}
    scored_rows = toxicity_scores(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    cases = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    # Low-quality documents labelled toxic often contain no toxic words, so use a lower threshold when including them.
    for qualities, min_agreement in (({1}, 0.95), ({0, 1}, 0.9)):
        votes = [
            label["toxic"] + predicted
            for label, predicted in cases
            if label["quality"] in qualities
        ]
        assert votes.count(2) >= min_agreement * (len(votes) - votes.count(0))
