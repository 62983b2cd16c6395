"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "row doc version data size key id start end spans bucket words scan found host group a.b".split()


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def make_corpus_with_duplicates(
    seed: int, num_originals: int, num_hot_copies: int
) -> list[tuple[int, str]]:
    """Generate texts of varying length with edited copies, shared boilerplate and one large near-duplicate cluster."""
    rng = random.Random(seed)
    vocabulary = generate_words(rng, 60)
    boilerplate = generate_words(rng, 14)

    def apply_random_edits(words: list[str]) -> list[str]:
        words = words[: len(words) - rng.choice([0, 0, 1, 2])]
        for _ in range(rng.randint(0, 1 + len(words) // 50) if words else 0):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return words

    texts = [
        rng.choices(vocabulary, k=rng.choice([1, 2, 4, 9, 14, 25, 60, 200]))
        for _ in range(num_originals)
    ]
    texts = [boilerplate + words if rng.random() < 0.4 else words for words in texts]
    texts += [
        apply_random_edits(words)
        for words in texts
        for _ in range(rng.choice([0, 0, 1, 3]))
    ]
    hot_text = rng.choices(vocabulary, k=90)
    texts += [apply_random_edits(hot_text) for _ in range(num_hot_copies)]
    rng.shuffle(texts)
    return [(i - 5, " ".join(words)) for i, words in enumerate(texts)]


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def brute_force_jaccard(rows, ngram_size: int, threshold: str) -> list[tuple]:
    shingles = defaultdict(set)
    min_similarity = Fraction(threshold)
    for doc_id, text in rows:
        words = tokenize_on_whitespace(text)
        if doc_id is not None:
            shingles[doc_id] |= {
                tuple(words[i : i + ngram_size])
                for i in range(max(len(words) - ngram_size + 1, bool(words)))
            }
    groups, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if groups[left] is not groups[right]:
                merged = groups[left] | groups[right]
                groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def find_marked_spans(mask: bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask)]


def brute_force_repeats(rows, min_bytes: int) -> list[tuple]:
    """Return (doc ID, byte count, removed byte count, removed spans, remaining bytes) for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for i in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[i : i + min_bytes], doc_id)
    for doc_id, data in encoded_rows:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if doc_id is not None and first_doc_ids[data[i : i + min_bytes]] < doc_id:
                removed_mask[i : i + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                find_marked_spans(removed_mask),
                kept_bytes,
            )
        )
    return results


def brute_force_contamination(rows, items, window_size: int) -> list[tuple]:
    """Return (doc ID, word count, matched word count, matched spans, benchmark item IDs) for each row."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    ngram_index, results = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + window_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_mask = bytearray(len(words))
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_mask[i : i + length] = b"\1" * length
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sum(hit_mask),
                find_marked_spans(hit_mask),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results
