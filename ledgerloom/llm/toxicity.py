"""Detect toxic passages as maximal-scoring segments of token log-odds.

1. Each token is scored with the log-odds of toxic versus clean text, under a Dirichlet prior (Monroe, Colaresi and
   Quinn, 2008). Tokens are words and their stems, so unseen inflections of an insult still match.
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. In clean text, the top segment score follows a length-dependent extreme-value distribution (Karlin and Altschul,
   1990). This determines which segments are significant. Their normalised scores are summed into an evidence
   feature, which a logistic regression maps to the document's toxicity probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    sequence,
    signum,
    size,
    transform,
    xxhash64,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.frames import (
    nest_input_columns,
    settle,
    unnest_input_columns,
    utf8_bytes,
)
from ledgerloom.llm.words import TEXT_BYTES_PER_BATCH, Words, alphanumeric, split_words

_SLOT_BITS = 24  # feature hashing width, which bounds the model size regardless of the vocabulary
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_NUM_FOLDS = 4

_PRIOR_COUNT, _PRIOR_SHARE = (
    0.5,
    0.01,
)  # a token's pseudo-count: a constant plus a fraction of its total count
# Feature selection thresholds: minimum log-odds, log-likelihood ratio, and number of unrelated toxic texts.
_LEAST_LOG_ODDS = 2.5
_LEAST_LIKELIHOOD = 6.0
_LEAST_FAMILIES = 3
_SIGNIFICANCE_LEVEL = 0.005  # maximum E-value: expected number of such passages in clean text of the same length

_SCAN_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"


class TokenScores(NamedTuple):
    """Log-odds of the selected tokens, and the negative default log-odds for all other words."""

    slots: np.ndarray
    log_odds: np.ndarray
    others: float


class ExtremeValueParams(NamedTuple):
    """Null model: clean text has ``rate * exp(-decay * x)`` segments per word scoring ``x`` or more above the minimum."""

    rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log E-value (expected segments scoring this high in clean text of this length)."""
        return self.decay * (score - _LEAST_LOG_ODDS) - log(self.rate * n_words)

    def significant(self, scan: Column) -> Column:
        """Return the segments that are statistically significant under the null model."""
        threshold = -math.log(_SIGNIFICANCE_LEVEL)
        return F.filter(
            scan["segments"],
            lambda segment: self.surprise(segment["score"], scan["n_words"])
            >= threshold,
        )

    def features(self, scan: Column) -> list[Column]:
        """Build features from the significant segments: intercept, total evidence, top score and text length."""
        passages = self.significant(scan)
        surprisals = transform(
            passages, lambda passage: self.surprise(passage["score"], scan["n_words"])
        )
        max_score = coalesce(array_max(passages["score"]), lit(0.0))
        evidence = aggregate(surprisals, lit(0.0), lambda acc, x: acc + x)
        return [
            lit(1.0),
            log1p(evidence),
            log1p(max_score),
            signum(max_score) * log1p(scan["n_words"]),
        ]


class ToxicityModel(NamedTuple):
    """Picklable model parameters for :func:`score_toxicity`."""

    tokens: TokenScores
    extremes: ExtremeValueParams
    weights: list[float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents, sampled by id hash, with ``toxic`` 0 or 1 in ``labels``.

    Other label values are ignored, and an id with both labels is treated as toxic. Identical texts are deduplicated.
    Calibration uses out-of-fold scores. Without any toxic examples, the model flags nothing as toxic.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(col(id_col).alias("id"), utf8_bytes(text_col).alias("data"))
    sampled_labels = (
        valid_labels.join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("data")
        .agg(F.max("toxic").alias("toxic"))
    )
    bucket_udf = arrow_udf(_near_duplicate_buckets, "long")
    examples = settle(examples.withColumn("family", bucket_udf("data")), "examples")

    token_counts = examples.mapInArrow(
        _count_tokens, "slot long, fold long, toxic double, clean double, families long"
    )
    token_counts = settle(token_counts, "counts")
    *fold_models, token_scores = _fit_token_scores(token_counts)
    scans = settle(
        examples.select(
            "toxic", _make_scanner(fold_models)("data", "family").alias("scan")
        ),
        "scans",
    )

    excess = aggregate(
        "scan.segments.score",
        lit(0.0),
        lambda acc, score: acc + score - _LEAST_LOG_ODDS,
    )
    clean_stats = scans.filter("toxic = 0").agg(
        F.sum("scan.n_words"), F.sum(size("scan.segments")), F.sum(excess)
    )
    # Smooth with a prior of one segment per 1,000 words so the distribution is defined when clean texts have none.
    n_words, n_segments, total_excess = (
        prior + (stat or 0) for prior, stat in zip((1000, 1, 1.0), clean_stats.first())
    )
    null_model = ExtremeValueParams(n_segments / n_words, n_segments / total_excess)
    training_data = np.array(
        scans.select("toxic", *null_model.features(col("scan"))).collect()
    ).reshape(-1, 5)
    return ToxicityModel(
        token_scores,
        null_model,
        _fit_logistic(training_data[:, 1:], training_data[:, 0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the ``toxic_passages`` to each row, without a shuffle.

    Each passage has a ``start`` and exclusive ``end`` in code points, a ``score``, and a ``p_value``: the probability
    that a clean text of the same length has a passage scoring at least as high. Scores depend only on the full text,
    so identical texts score the same. Null texts and texts without words get no passages and the lowest score. Input
    columns with the same names as the output columns are overwritten.
    """
    scan = col("scan")
    logit = sum(
        weight * feature
        for weight, feature in zip(model.weights, model.extremes.features(scan))
    )

    def with_p_value(span: Column) -> Column:
        return span.withField(
            "p_value",
            -expm1(-exp(-model.extremes.surprise(span["score"], scan["n_words"]))),
        )

    return unnest_input_columns(
        nest_input_columns(
            docs, scan=_make_scanner([model.tokens])(utf8_bytes(text_col), lit(0))
        ),
        toxicity=1 / (1 + exp(-logit)),
        toxic_passages=transform(model.extremes.significant(scan), with_p_value),
    )


def maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first, last, score), given the prefix sums around each positive score."""
    stack: list[tuple[int, int, int]] = (
        []
    )  # (first, last, index of the nearest earlier segment with a lower start sum)
    for last in range(len(sums_before)):
        first, lower_idx = last, len(stack) - 1
        while True:
            while (
                lower_idx >= 0
                and sums_before[stack[lower_idx][0]] >= sums_before[first]
            ):
                lower_idx = stack[lower_idx][2]
            if lower_idx < 0 or sums_after[stack[lower_idx][1]] >= sums_after[last]:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            first, lower_idx = merged[0], merged[2]
        stack.append((first, last, lower_idx))
    return [
        (first, last, sums_after[last] - sums_before[first]) for first, last, _ in stack
    ]


def _hash_tokens(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash slots) for whole words, then for each stem length, skipping shorter words."""
    for stem_len in (None, *_STEM_LENGTHS):
        indices = np.flatnonzero(words.lengths >= (stem_len or 1))
        yield indices, (
            arrays.mix64(words.hashes(stem_len)[indices] + (stem_len or 0))
            >> 64 - _SLOT_BITS
        ).view(np.int64)


def _tokenize_in_batches(data: pa.Array) -> Iterator[tuple[slice, Words]]:
    for rows in arrays.slice_by_weight(
        np.diff(arrays.flatten_binary(data)[1]), TEXT_BYTES_PER_BATCH
    ):
        yield rows, split_words(data[rows].to_pylist(), alphanumeric)


def _near_duplicate_buckets(data: pa.Array) -> pa.Array:
    """Assign each text to one of 64 buckets by bigram MinHash, so near-duplicates usually share a bucket and fold."""
    min_hashes = np.zeros(len(data), np.uint64)
    for rows, words in _tokenize_in_batches(data):
        hashes = words.hashes()
        starts = arrays.lengths_to_offsets(words.counts)[:-1][words.counts > 0]
        previous = np.roll(hashes, 1)
        previous[starts] = 0
        min_hashes[rows][words.counts > 0] = np.minimum.reduceat(
            arrays.mix64(arrays.mix64(previous) + hashes), starts
        )
    return pa.array((min_hashes % 64).astype(np.int64))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean counts per token and fold, with a bitmask of the toxic texts' near-duplicate buckets.

    Each text contributes the square root of its term frequency, so one long text can't get a token selected.
    """

    def iter_token_weights() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for rows, words in _tokenize_in_batches(batch["data"]):
                toxic, bucket = arrays.columns(batch[rows], "toxic", "family")
                doc_idx = arrays.segment_indices(words.counts)
                pairs = np.concatenate(
                    [
                        doc_idx[indices] << _SLOT_BITS | slot
                        for indices, slot in _hash_tokens(words)
                    ]
                )
                pairs, counts = np.unique(pairs, return_counts=True)
                doc_idx, slot = np.divmod(pairs, 1 << _SLOT_BITS)
                # Round to multiples of 1/16 so floating-point sums are exact and independent of order.
                weight = np.rint(16 * np.sqrt(counts)) / 16
                yield slot * _NUM_FOLDS + bucket[doc_idx] % _NUM_FOLDS, weight, toxic[
                    doc_idx
                ], toxic[doc_idx] << bucket[doc_idx]

    for key, *values in arrays.coalesce_batches(iter_token_weights(), 1 << 20):
        order = np.argsort(key)
        weight, is_toxic, bucket_bit = (column[order] for column in values)
        starts, _ = arrays.find_runs(key[order])
        slot, fold = np.divmod(key[order[starts]], _NUM_FOLDS)
        toxic, clean = (
            np.add.reduceat(weight * (is_toxic == label), starts) for label in (1, 0)
        )
        bucket_mask = np.bitwise_or.reduceat(bucket_bit, starts)
        yield pa.record_batch(
            {
                "slot": slot,
                "fold": fold,
                "toxic": toxic,
                "clean": clean,
                "families": bucket_mask,
            }
        )


def _fit_token_scores(token_counts: DataFrame) -> list[TokenScores]:
    """Return token scores fitted with each fold held out in turn, followed by the scores fitted on all folds."""
    model_ids = explode(
        array_remove(sequence(lit(0).cast("long"), lit(_NUM_FOLDS)), col("fold"))
    )
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    totals = np.ones((_NUM_FOLDS + 1, 2))
    for fold, *class_counts in token_counts.groupBy("fold").agg(*count_aggs).collect():
        totals[np.arange(_NUM_FOLDS + 1) != fold] += class_counts
    toxic_share = lit((totals[:, 0] / totals.sum(axis=1)).tolist())[col("model")]

    n_buckets = bit_count(bit_or("families")).alias("families")
    has_min_support = col("families") >= _LEAST_FAMILIES
    candidate_slots = (
        token_counts.filter("toxic > 0")
        .groupBy("slot")
        .agg(n_buckets)
        .filter(has_min_support)
    )
    per_model = token_counts.join(candidate_slots, "slot", "left_semi").withColumn(
        "model", model_ids
    )
    per_model = (
        per_model.groupBy("slot", "model")
        .agg(*count_aggs, n_buckets)
        .filter(has_min_support)
    )
    toxic, clean = col("toxic"), col("clean")
    prior = _PRIOR_COUNT + _PRIOR_SHARE * (toxic + clean)
    log_odds = log((toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior))
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (toxic + clean) / expected_share), lit(0.0))
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    selected_tokens = per_model.filter(
        (log_odds >= _LEAST_LOG_ODDS) & (log_likelihood_ratio >= _LEAST_LIKELIHOOD)
    )
    table = selected_tokens.select(
        "model", "slot", log_odds.alias("log_odds"), "toxic", "clean"
    ).toArrow()
    model, slot, score, *class_counts = arrays.columns(table, *table.column_names)

    def build_token_scores(model_id: int) -> TokenScores:
        mask = model == model_id
        p_toxic, p_clean = (
            1 - counts[mask].sum() / total
            for counts, total in zip(class_counts, totals[model_id])
        )
        return TokenScores(
            slot[mask], score[mask], min(math.log(p_toxic / p_clean), -0.001)
        )

    return [build_token_scores(model_id) for model_id in range(_NUM_FOLDS + 1)]


def _make_scanner(models: list[TokenScores]):
    """Build a UDF that returns a text's word count and maximal segments, using ``models[model_key % len(models)]``."""

    def scan(data: pa.Array, model_key: pa.Array) -> pa.Array:
        model_ids = model_key.to_numpy() % len(models)
        scans = [
            chunk
            for i, model in enumerate(models)
            for chunk in _scan(data.filter(model_ids == i), model)
        ]
        return pa.concat_arrays(scans).take(
            np.argsort(np.argsort(model_ids, kind="stable"))
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and evaluate it twice.
    return arrow_udf(scan, _SCAN_SCHEMA).asNondeterministic()


def _scan(data: pa.Array, model: TokenScores) -> Iterator[pa.StructArray]:
    log_odds_by_slot = np.zeros(1 << _SLOT_BITS, np.float16)
    log_odds_by_slot[model.slots] = model.log_odds
    for _, words in _tokenize_in_batches(data):
        word_scores = np.zeros(len(words.starts))
        for indices, slot in _hash_tokens(words):
            word_scores[indices] = np.maximum(
                word_scores[indices], log_odds_by_slot[slot]
            )
        scored_words = np.flatnonzero(word_scores)
        offsets = arrays.lengths_to_offsets(words.counts)
        bounds = np.searchsorted(scored_words, offsets)
        segment_counts = np.zeros(len(words.counts), np.int64)
        span_rows = []
        for doc_idx in np.flatnonzero(np.diff(bounds)):
            hits = scored_words[bounds[doc_idx] : bounds[doc_idx + 1]]
            prefix_sums = np.cumsum(word_scores[hits]) + model.others * (
                hits - hits[0] - np.arange(len(hits))
            )
            segments = maximal_segments(
                (prefix_sums - word_scores[hits]).tolist(), prefix_sums.tolist()
            )
            span_rows += [
                (hits[first], hits[last], score) for first, last, score in segments
            ]
            segment_counts[doc_idx] = len(segments)
        spans = np.array(span_rows, [("first", "i8"), ("last", "i8"), ("score", "f8")])
        starts = words.starts[spans["first"]]
        ends = (words.starts + words.lengths)[spans["last"]]
        segments = arrays.struct_list_array(
            segment_counts, start=starts, end=ends, score=spans["score"].copy()
        )
        yield arrays.struct_array(n_words=words.counts, segments=segments)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with Newton's method.

    Weak L2 regularization keeps the weights finite on separable data. It shrinks them towards a prior under which a
    text without evidence is not toxic.
    """
    prior = np.array([-4.0, 1.0, 1.0, 0.0])
    l2_penalty = 0.3
    weights = np.zeros_like(prior)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 2)
    if weights[-1] > 0 and features[:, -1].any():
        # Text length may lower the score but must never raise it, so refit without the length feature.
        return _fit_logistic(features * [1, 1, 1, 0], labels)
    return weights.round(9).tolist()
