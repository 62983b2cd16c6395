import random
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm.crf import forward_backward
from ledgerloom.llm.jobs import document_languages
from ledgerloom.llm.language import fit_languages, identify_language
from tests.llm.corpus import documents, generate_words
from tests.support import read_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The word "so" appears in both.
ALPHABETS = {"ka": "kaitu", "ми": "мирен"}


def generate_text(lang, num_words, seed=0):
    return " ".join(generate_words(random.Random(seed), num_words, ALPHABETS[lang]))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    scores = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        paths = np.array(list(product(range(3), repeat=length)), int)
        tokens = np.arange(start, start + length)
        weights = np.exp(
            scores[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(lang, 40, doc_id)} so {generate_text(lang, 9, -doc_id)}",
            lang,
        )
        for doc_id in range(60)
        for lang in ALPHABETS
    ]
    edge_case_rows = [rows[0], (None, None, "xx"), (1, "123", "xx"), (2, "text", None)]
    return fit_languages(
        documents(spark, rows + edge_case_rows, SCHEMA), max_documents=100
    )


def test_detects_code_switching_and_labels_shared_word_from_context(spark, model):
    segments = [
        ("ka", f"{generate_text('ka', 9)} so {generate_text('ka', 9, 1)}"),
        ("ми", f"{generate_text('ми', 3)} so {generate_text('ми', 3, 1)}"),
    ]
    text = "; ".join(words for _, words in segments)
    row = identify_language(documents(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.lang_score) == ("ka", pytest.approx(19 / 26, abs=0.02))


def test_edge_cases(spark, model):
    long_text = f"{generate_text('ka', 20_000)} {generate_text('ми', 30_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🙂"),
        (4, long_text),
        (None, "k" * 50_000),
        *[(5, generate_text("ka", 2).upper())] * 2,
    ]
    predictions = identify_language(
        documents(spark, rows).withColumnRenamed("key", "lang_pred"), model
    ).collect()
    assert model.languages == ["ka", "ми"] and len(predictions) == 7
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        1: "und",
        2: "und",
        3: "und",
        4: "ми",
        5: "ka",
        None: "ka",
    }
    assert all(
        (row.lang_score == 0) if row.lang_pred == "und" else (0.5 < row.lang_score <= 1)
        for row in predictions
    )


def test_empty_inputs(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    untrained_model = fit_languages(documents(spark, [], SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_sample_data(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    held_out = [
        row
        for row in document_languages(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )
