"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is represented by its affixes, character n-grams and lexicon features. Language labels are only available
per document, so training sequences are built by concatenating runs of words from different documents. This lets the
transition weights model both monolingual text and language switches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.crf import forward_backward
from ledgerloom.llm.frames import nest_input_columns, unnest_input_columns, utf8_bytes
from ledgerloom.llm.words import Words, alphabetic, split_words

UNDETERMINED = "und"

_SLOT_BITS = 18  # width of a hashed feature index, in bits
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3  # minimum occurrences of a word in the training sequences
_LONGEST_RUN, _RUNS_PER_SEQUENCE = 32, 4
_PASSES, _STEP, _DECAY = 30, 0.25, 2.0
_TEXT_BYTES_PER_BATCH = 6 << 20  # divided by the number of languages

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, each with a class encoding its dominant language and that language's share."""

    words: np.ndarray
    classes: np.ndarray


class LanguageModel(NamedTuple):
    """Picklable model parameters for :func:`identify_language`."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray  # shape: (languages, hashed features)
    transitions: np.ndarray


def fit_languages(
    docs: DataFrame,
    max_documents: int = 2000,
    runs_per_document: int = 8,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_documents`` texts, sampled by hash and balanced across languages where possible.

    Each text contributes up to ``runs_per_document`` runs of up to 32 words, sampled from the whole text. Rows with
    no language label or no letters are ignored, and identical texts are deduplicated. If there are no training
    examples, the model recognises no languages.
    """
    labelled = docs.filter(isnotnull(lang_col) & col(text_col).rlike(r"\p{L}")).select(
        col(lang_col).cast("string").alias("lang"),
        xxhash64(text_col).alias("key"),
        utf8_bytes(text_col).alias("data"),
    )
    # Rank within hash buckets first to avoid skew: otherwise a single task would sort a dominant language.
    keys = labelled.select("lang", "key").distinct()
    for num_buckets in (1024, 1):
        window = Window.partitionBy("lang", pmod("key", lit(num_buckets))).orderBy(
            "key"
        )
        keys = keys.withColumn("turn", row_number().over(window)).filter(
            col("turn") <= max_documents
        )
    sampled_keys = keys.orderBy("turn", "lang").limit(max_documents)

    def sample_batch_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [
                _sample_runs(text, runs_per_document)
                for text in batch["data"].to_pylist()
            ]
            yield batch.select(["key", "lang"]).append_column(
                "runs", pa.array(samples, pa.list_(pa.binary()))
            )

    examples = labelled.join(broadcast(sampled_keys), ["lang", "key"], "left_semi")
    examples = examples.mapInArrow(
        sample_batch_runs, "key long, lang string, runs array<binary>"
    ).distinct()
    return train(
        [
            (lang, bytes(run))
            for _, lang, runs in sorted(examples.collect())
            for run in runs
        ]
    )


def _sample_runs(text: bytes, count: int) -> list[bytes]:
    """Sample up to ``count`` random-length runs of words, truncating very long words to bound the sample size."""
    words = split_words([text], alphabetic)
    rng = np.random.default_rng(zlib.crc32(text))
    decoded = text.decode("utf-8", "surrogateescape")
    offsets = arrays.lengths_to_offsets(
        rng.integers(1, _LONGEST_RUN + 1, len(words.starts))
    )
    ends = words.starts + np.minimum(words.lengths, 64)
    runs = (
        slice(offsets[run], offsets[run + 1])
        for run in rng.permutation(np.sum(offsets < len(ends)))[:count]
    )
    return [
        " ".join(
            decoded[start:end] for start, end in zip(words.starts[run], ends[run])
        ).encode()
        for run in runs
    ]


def train(runs: list[tuple[str, bytes]]) -> LanguageModel:
    """Train the CRF on sequences concatenated from (language, text) runs.

    Uses AdaGrad to maximise the L2-regularised conditional log-likelihood.
    """
    runs = [runs[index] for index in np.random.default_rng(0).permutation(len(runs))]
    languages, run_labels = np.unique(
        [lang for lang, _ in runs] or [UNDETERMINED], return_inverse=True
    )
    words = split_words([text for _, text in runs] or [b""], alphabetic)
    labels = np.repeat(run_labels, words.counts)
    lengths = _sum_chunks(words.counts, _RUNS_PER_SEQUENCE)
    vocabulary = _Vocabulary(words)

    counts = np.zeros((len(vocabulary.hashes), len(languages)))
    np.add.at(counts, (vocabulary.of_word, labels), 1)
    totals = counts.sum(axis=1)
    classes = counts.argmax(axis=1) * 4 + (
        3 * counts.max(axis=1) / totals
    ).round().astype(np.int64)
    lexicon = Lexicon(
        vocabulary.hashes[totals >= _LEXICON_MIN_COUNT],
        classes[totals >= _LEXICON_MIN_COUNT],
    )
    word_idx, feature_idx = vocabulary.features(lexicon)
    observed_transitions = np.zeros((len(languages), len(languages)))
    non_initial_idx = np.flatnonzero(arrays.concat_ranges(0, lengths))
    np.add.at(
        observed_transitions, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1
    )

    weights = np.zeros((len(languages), 1 << _SLOT_BITS))
    transitions = np.zeros_like(observed_transitions)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(observed_transitions)
    for _ in range(_PASSES):
        scores = _sum_by_group(word_idx, weights, feature_idx, len(counts)).T[
            vocabulary.of_word
        ]
        marginals, expected_transitions = forward_backward(scores, lengths, transitions)
        residuals = counts.T - _sum_by_group(
            vocabulary.of_word, marginals.T, slice(None), len(counts)
        )
        for params, sq_grads, grad, learning_rate in (
            (
                weights,
                weight_sq_grads,
                _sum_by_group(feature_idx, residuals, word_idx, 1 << _SLOT_BITS)
                - _DECAY * weights,
                _STEP,
            ),
            (
                transitions,
                transition_sq_grads,
                observed_transitions - expected_transitions - _DECAY * transitions,
                4 * _STEP,
            ),
        ):
            sq_grads += grad * grad
            params += learning_rate * grad / np.sqrt(sq_grads)
    return LanguageModel(
        languages.tolist(), lexicon, weights.astype(np.float32), transitions
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to each row, without a shuffle.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name, and ``lang_score``
    is its expected share of the words. ``lang_spans`` lists runs of words with the same most likely language, as
    ``start``, exclusive ``end`` (in code points) and ``lang``. Each text is decoded as one sequence, regardless of
    length. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model recognises no
    languages. Identical texts get identical results. Input columns named like the output columns are overwritten.
    """

    def predict_batch(data: pa.Array) -> pa.Array:
        # Batch texts of similar length together, because a batch takes one step per word of its longest text.
        sizes = np.diff(arrays.flatten_binary(data)[1])
        order = np.argsort(sizes)
        chunks = arrays.slice_by_weight(
            sizes[order], _TEXT_BYTES_PER_BATCH // max(4, len(model.languages))
        )
        predictions = [
            _predict_languages(data.take(order[rows]).to_pylist(), model)
            for rows in chunks
        ]
        return pa.concat_arrays(predictions).take(np.argsort(order))

    # Mark the UDF nondeterministic so the optimiser doesn't inline it into a downstream filter and evaluate it twice.
    prediction = arrow_udf(predict_batch, _RESULT_SCHEMA).asNondeterministic()(
        utf8_bytes(text_col)
    )
    output_fields = {
        "lang_pred": "found.lang",
        "lang_score": "found.score",
        "lang_spans": "found.spans",
    }
    return unnest_input_columns(
        nest_input_columns(docs, found=prediction),
        **{name: col(field) for name, field in output_fields.items()},
    )


def _predict_languages(texts: list[bytes], model: LanguageModel) -> pa.StructArray:
    words = split_words(texts, alphabetic)
    vocabulary = _Vocabulary(words)
    word_idx, feature_idx = vocabulary.features(model.lexicon)
    scores = _sum_by_group(
        word_idx, model.weights, feature_idx, len(vocabulary.hashes)
    ).T[vocabulary.of_word]
    marginals, _ = forward_backward(scores, words.counts, model.transitions)

    lang_names = np.array([*model.languages, UNDETERMINED])
    text_idx = arrays.segment_indices(words.counts)
    shares = _sum_by_group(text_idx, marginals.T, slice(None), len(texts)) / np.maximum(
        words.counts, 1
    )
    lang = lang_names[np.where(words.counts > 0, shares.argmax(axis=0), -1)]
    word_labels = marginals.argmax(axis=1)
    run_starts, run_lengths = arrays.find_runs(text_idx, word_labels)
    spans = arrays.struct_list_array(
        np.bincount(text_idx[run_starts], minlength=len(texts)),
        start=words.starts[run_starts],
        end=(words.starts + words.lengths)[run_starts + run_lengths - 1],
        lang=pa.array(lang_names[word_labels[run_starts]]),
    )
    score = shares.max(axis=0).round(9) * (lang != UNDETERMINED)
    return arrays.struct_array(lang=pa.array(lang), score=score, spans=spans)


class _Vocabulary:
    """The deduplicated words of a batch, so that features are extracted once per distinct word."""

    def __init__(self, words: Words):
        self.hashes, first_idx, self.of_word = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        self._lengths = words.lengths[first_idx]
        self._letters = words.letters[
            arrays.concat_ranges(words.firsts[first_idx], self._lengths)
        ]

    def features(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hashed feature index of every feature occurrence."""
        word_idx = arrays.segment_indices(self._lengths)
        char_pos = arrays.concat_ranges(0, self._lengths)
        remaining = self._lengths[word_idx] - char_pos
        in_lexicon, lexicon_idx = arrays.search_sorted(lexicon.words, self.hashes)
        groups = [
            (np.flatnonzero(in_lexicon), "word", self.hashes[in_lexicon]),
            (
                np.flatnonzero(in_lexicon),
                "class",
                arrays.mix64(lexicon.classes[lexicon_idx]),
            ),
        ]
        ngram_hashes = np.zeros(len(word_idx), np.uint64)
        for size in range(1, _LONGEST_AFFIX + 1):
            ngram_hashes = arrays.mix64(ngram_hashes + np.roll(self._letters, 1 - size))
            masks = {
                "prefix": (char_pos == 0) & (remaining >= size),
                "suffix": remaining == size,
            }
            if size <= _LONGEST_GRAM:
                masks["gram"] = remaining >= size
            groups += [
                (word_idx[mask], kind, ngram_hashes[mask])
                for kind, mask in masks.items()
            ]
        feature_idx = [
            ((hashes + zlib.crc32(kind.encode())) % (1 << _SLOT_BITS)).view(np.int64)
            for _, kind, hashes in groups
        ]
        return np.concatenate([indices for indices, _, _ in groups]), np.concatenate(
            feature_idx
        )


def _sum_by_group(
    group_ids: np.ndarray,
    rows: np.ndarray,
    indices: np.ndarray | slice,
    num_groups: int,
) -> np.ndarray:
    """For each row, sum the values at ``indices``, grouped by ``group_ids``."""
    return np.array(
        [np.bincount(group_ids, row[indices], num_groups) for row in rows], np.float64
    )


def _sum_chunks(values: np.ndarray, chunk_size: int) -> np.ndarray:
    return np.add.reduceat(values, np.arange(0, len(values), chunk_size))
