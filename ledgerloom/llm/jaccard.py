"""Exact Jaccard similarity self-join on word shingles, implemented as a size-aware heavy-light join.

With shingles ordered by ascending frequency, two similar sets share at least two shingles in their short prefixes.
This overlap join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):
small sets enumerate the two-shingle subsets of their prefix, large sets scan the inverted list of each prefix
shingle, and the size boundary between them is chosen from the estimated cost of each strategy.

Short inverted lists are expanded into candidate pairs. Long lists never are: their sets are assigned to a *cell*,
which is compared in tiles of bounded size, each returning one row per set. Two exact optimizations avoid
enumerating all pairs in a large group of duplicates:

- Equal-sized sets that differ only in shingles unique to them form an equivalence *class*, which is joined once.
- Sets close enough to the centre (the majority shingles) of an oversized cell form a *clique*. By the triangle
  inequality they are all linked, so their links are counted directly and they are compared only with outside sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.arrays import columns, flatten_lists, segment_indices, find_runs
from ledgerloom.llm.frames import settle, utf8_bytes
from ledgerloom.llm.shingles import shingle_sets
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.networks import connected_components

SETS_PER_BLOCK = 1024

_SHINGLES_PER_BLOCK = 1 << 19
_SHORT_LIST_SIZE = 8
_TILE_PAIRS_PER_ROW = (
    1000  # comparing this many pairs in a tile costs as much as shuffling one row
)
_MAX_MATRIX_CELLS = 1 << 20


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    size_boundary: int | None = None,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component)
    and ``n_links`` (the number of other documents directly linked to it). Text is split on ASCII whitespace, with
    A-Z lowercased. Shingles are compared by hashes of at least 48 bits.

    The threshold is inclusive. A text with fewer than ``shingle_words`` words is a single shingle. A null text or
    one without words has no shingles and no links. Long texts are not truncated. Rows with a null id are dropped.
    Rows with the same id form one document with the union of their shingles, so duplicate rows have no effect.
    ``size_boundary`` overrides the cost-based boundary; neither it nor ``sets_per_block`` affects the result.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be over 0.5 and at most 1, and shingle_words at least 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col(id_col).cast("long").alias("doc"), utf8_bytes(text_col).alias("data")
    )
    texts = texts.filter("doc IS NOT NULL")
    sets = settle(shingle_sets(texts, shingle_words, similarity), "sets")

    is_linked_within_class = _is_similar(
        F.size("shared").cast("long"), 2 * col("size"), similarity
    )
    by_digest = sets.filter("digest IS NOT NULL").groupBy(
        "digest", is_linked_within_class.alias("linked_inside")
    )
    classes = settle(
        by_digest.agg(F.min("doc").alias("first"), count("*").alias("copies")),
        "classes",
    )
    distinct_sets = sets.filter("digest IS NOT NULL AND size > 1").drop("digest")
    distinct_sets = distinct_sets.join(
        classes.selectExpr("first AS doc", "copies"), "doc"
    )
    prefixes = settle(_build_prefixes(distinct_sets, similarity), "prefixes")
    boundary = (
        choose_size_boundary(prefixes) if size_boundary is None else size_boundary
    )
    members = settle(
        _assign_cells(_build_signatures(prefixes, boundary, similarity), similarity),
        "members",
    )
    cliques = settle(
        _find_cliques(members, distinct_sets, similarity, sets_per_block), "cliques"
    )
    cell_links = _compare_cells(
        members, distinct_sets, cliques, similarity, sets_per_block
    )
    edges = settle(cell_links.unionByName(_count_clique_links(cliques)), "linked")

    components = connected_components(edges, "doc", "least").withColumnRenamed(
        "node", "first"
    )
    link_counts = edges.groupBy(col("doc").alias("first")).agg(
        F.sum("links").alias("links")
    )
    per_class = classes.join(components, "first", "left").join(
        link_counts, "first", "left"
    )
    per_class = per_class.withColumn(
        "links", expr("if(linked_inside, copies - 1, 0) + coalesce(links, 0)")
    )
    per_class = per_class.filter("links > 0").selectExpr(
        "digest", "coalesce(component, first) AS component", "links"
    )
    linked_docs = lookup_join(sets.select("doc", "digest"), per_class, "digest")
    all_docs = (
        texts.select("doc").distinct().join(sets.select("doc", "size"), "doc", "left")
    )
    return all_docs.join(linked_docs, "doc", "left").selectExpr(
        "doc AS doc_id",
        "coalesce(size, 0) AS n_shingles",
        "coalesce(component, doc) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _build_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build each set's prefix: enough of its rarest shared shingles that any similar set must contain two of them."""
    min_overlap = expr(
        f"(size * {similarity.numerator} + {similarity.denominator - 1}) DIV {similarity.denominator}"
    )
    prefix_length = (F.size("shared") - min_overlap + 2).cast("int")

    def add_scan_cost(cost: Column, doc_freq: Column) -> Column:
        return (
            cost
            + 1
            + when(doc_freq <= _SHORT_LIST_SIZE, doc_freq / 2).otherwise(
                1 + doc_freq / _TILE_PAIRS_PER_ROW
            )
        )

    return sets.select(
        "doc",
        "size",
        F.size("shared").alias("n_shared"),
        F.slice("shared", 1, prefix_length).alias("prefix"),
        aggregate(F.slice("uses", 1, prefix_length), lit(0.0), add_scan_cost).alias(
            "scan_cost"
        ),
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the set size that minimizes row count when sets up to it enumerate subsets and larger ones scan lists."""
    prefix_length = F.size("prefix").cast("double")
    saving = F.sum(col("scan_cost") - prefix_length * (prefix_length - 1) / 2)
    # With four size buckets per doubling, at most a few hundred rows are collected to the driver.
    by_size = prefixes.groupBy(ceil(4 * log2("size"))).agg(
        F.max("size").alias("size"), saving.alias("saving")
    )
    sizes, savings = zip((0, 0.0), *sorted(by_size.select("size", "saving").collect()))
    return sizes[np.argmax(np.cumsum(savings))]


def _build_signatures(
    prefixes: DataFrame, boundary: int, similarity: Fraction
) -> DataFrame:
    """Build the inverted list entries for all sets. ``shingles`` is the overlap implied by a signature match."""
    entries = prefixes.select(
        "doc",
        "size",
        "n_shared",
        "prefix",
        posexplode("prefix").alias("place", "shingle"),
    )
    # Upper bound on the overlap of two sets if this is the second shingle they share.
    entries = entries.withColumn("reach", col("n_shared") - col("place") + 1)
    subsets = entries.filter(col("size") <= boundary).withColumn(
        "rarer", explode(F.slice("prefix", 1, "place"))
    )
    # The single-shingle lists also include small sets that are large enough to be similar to a large set.
    singles = entries.filter(
        col("size") * similarity.denominator >= (boundary + 1) * similarity.numerator
    )
    common_cols = ("doc", "size", "reach")
    return subsets.selectExpr(
        *common_cols, "xxhash64(rarer, shingle) AS signature", "2 AS shingles"
    ).unionByName(
        singles.selectExpr(*common_cols, "shingle AS signature", "1 AS shingles")
    )


def _assign_cells(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``cell`` and ``doc`` assignments such that any two similar sets share at least one cell."""
    list_stats = entries.groupBy("signature").agg(
        count("*").alias("length"), F.min("doc").alias("cell")
    )
    postings = lookup_join(entries, list_stats.filter("length > 1"), "signature")
    # Long lists with the same minimum doc id are usually the same group of near-duplicates, so they share a cell.
    long_list_members = postings.filter(col("length") > _SHORT_LIST_SIZE).select(
        "cell", "doc"
    )

    short_lists = postings.filter(col("length") <= _SHORT_LIST_SIZE).groupBy(
        "signature", "shingles"
    )
    short_lists = short_lists.agg(
        collect_list(struct("doc", "size", "reach")).alias("entries")
    )
    pairs = short_lists.withColumn("one", explode("entries")).withColumn(
        "other", explode("entries")
    )
    max_overlap = least("one.reach", "other.reach", "one.size", "other.size")
    size_sum = expr("one.size + other.size")
    pairs = pairs.filter("one.doc < other.doc").filter(
        _is_similar(max_overlap, size_sum, similarity)
    )
    by_pair = pairs.groupBy(
        col("one.doc").alias("cell"), col("other.doc").alias("partner")
    )
    candidates = by_pair.agg(F.sum("shingles").alias("shingles")).filter(
        "shingles >= 2"
    )
    short_list_members = candidates.select(
        "cell", explode(array("cell", "partner")).alias("doc")
    )
    return long_list_members.unionByName(short_list_members).distinct()


def _is_similar(overlap, size_sum, similarity: Fraction):
    """Check whether two sets with combined size ``size_sum`` meet the threshold. Accepts Columns or NumPy arrays."""
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= size_sum * similarity.numerator
    )


def _find_cliques(
    members: DataFrame, sets: DataFrame, similarity: Fraction, sets_per_block: int
) -> DataFrame:
    """Find disjoint cliques of pairwise similar sets, returning ``doc``, ``copies`` and ``clique``."""
    oversized_cells = (
        members.groupBy("cell").count().filter(col("count") > sets_per_block)
    )
    largest_cell = max_by("cell", struct("count", "cell")).alias("clique")
    candidates = settle(
        lookup_join(members, oversized_cells, "cell").groupBy("doc").agg(largest_cell),
        "applicants",
    )
    candidate_counts = candidates.groupBy("clique").agg(count("*").alias("voters"))
    candidates = sets.join(candidates, "doc")

    # The centre is bounded: at most twice the average set size can occur in a majority of the sets.
    shingle_counts = (
        candidates.select("clique", explode("shared").alias("shingle"))
        .groupBy("clique", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(candidate_counts, "clique").filter(
        "2 * count > voters"
    )
    centres = majority_shingles.groupBy("clique").agg(
        collect_list("shingle").alias("centre")
    )

    # Two sets are similar if their symmetric difference is at most (1 - s) / (1 + s) of their combined size. By the
    # triangle inequality, that difference is at most the sum of their distances to the centre.
    distance = (
        col("size") + F.size("centre") - 2 * F.size(array_intersect("shared", "centre"))
    )
    denominator = similarity.denominator
    numerator = similarity.numerator
    is_close = distance * (denominator + numerator) <= col("size") * (
        denominator - numerator
    )
    return (
        lookup_join(candidates, centres, "clique")
        .filter(is_close)
        .select("doc", "copies", "clique")
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return the intra-clique link count and the clique's minimum id (``least``) for each set with such links."""
    totals = cliques.groupBy("clique").agg(
        F.min("doc").alias("least"), F.sum("copies").alias("total")
    )
    link_counts = lookup_join(cliques, totals, "clique").selectExpr(
        "doc", "least", "total - copies AS links"
    )
    return link_counts.filter("links > 0")


def _plan_cell_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Compute block counts for cells that need splitting: ``inner`` for the ``main`` clique, ``outer`` for the rest."""

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        return least(
            n_sets,
            ceil(greatest(n_sets / sets_per_block, n_shingles / _SHINGLES_PER_BLOCK)),
        )

    clique_stats = members.groupBy("cell", "clique").agg(
        count("*").alias("sets"), F.sum("size").alias("shingles")
    )
    largest = F.max(
        when(isnotnull("clique"), struct("sets", "shingles", "clique"))
    ).alias("largest")
    cells = clique_stats.groupBy("cell").agg(
        F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"), largest
    )
    main_sets = zeroifnull("largest.sets")
    main_shingles = zeroifnull("largest.shingles")
    return cells.select(
        "cell",
        col("largest.clique").alias("main"),
        count_blocks(main_sets, main_shingles).alias("inner"),
        count_blocks(col("sets") - main_sets, col("shingles") - main_shingles).alias(
            "outer"
        ),
    ).filter(isnotnull("main") | (col("outer") > 1))


def _compare_cells(
    members: DataFrame,
    sets: DataFrame,
    cliques: DataFrame,
    similarity: Fraction,
    sets_per_block: int,
) -> DataFrame:
    """Return the link count and minimum reachable id (``least``) per tile and linked set, except intra-clique links."""
    members = members.join(cliques.select("doc", "clique"), "doc", "left")
    block_plan = _plan_cell_blocks(
        members.join(sets.select("doc", "size"), "doc"), sets_per_block
    )
    doc_cells = members.groupBy("doc", "clique").agg(
        collect_list("cell").alias("cells")
    )
    assignments = lookup_join(
        doc_cells.withColumn("cell", explode("cells")), block_plan, "cell", "left"
    )
    assignments = assignments.fillna({"inner": 0, "outer": 1}).filter(col("outer") > 0)

    # Outer blocks are numbered first and paired with every block. Inner blocks are paired only with outer blocks.
    is_inner = col("clique") == col("main")
    inner = col("inner")
    outer = col("outer")
    doc_hash = xxhash64("doc")
    assignments = assignments.select(
        "doc",
        "cell",
        "clique",
        when(is_inner, outer + pmod(doc_hash, inner))
        .otherwise(pmod(doc_hash, outer))
        .alias("block"),
        when(is_inner, outer).otherwise(outer + inner).alias("partners"),
        F.filter("cells", lambda cell: cell < col("cell")).alias("earlier_cells"),
    ).join(sets.select("doc", "size", "copies", "shared"), "doc")
    tiled = assignments.withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )
    tiled = tiled.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return tiled.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, similarity), "doc long, least long, links long"
    )


def _compare_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    doc, size, copies, block, low, high = columns(
        tile, "doc", "size", "copies", "block", "low", "high"
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_linked = _is_similar(
        _intersection_sizes(tile["shared"], left, right),
        size[left, None] + size[right],
        similarity,
    )
    # Count each pair once: in its clique if both sets are in the same one, otherwise in the first cell they share.
    clique = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_linked &= (clique[left, None] != clique[right]) | (clique[right] < 0)
    is_linked &= _intersection_sizes(tile["earlier_cells"], left, right) == 0
    if low[0] == high[0]:
        is_linked &= left[:, None] < right

    links = np.zeros(len(doc), np.int64)
    links[left] += is_linked @ copies[right]
    links[right] += copies[left] @ is_linked
    left_idx, right_idx = np.nonzero(is_linked)
    roots = _component_roots(len(doc), left[left_idx], right[right_idx])
    min_doc = doc.copy()
    np.minimum.at(min_doc, roots, doc)
    return pa.table(
        {
            "doc": doc[links > 0],
            "least": min_doc[roots][links > 0],
            "links": links[links > 0],
        }
    )


def _intersection_sizes(
    lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left list with each other right list, as an incidence matrix product."""
    values, lengths = flatten_lists(lists)
    order = np.argsort(values)
    _, counts = find_runs(values[order])
    row_idx = segment_indices(lengths)[order][np.repeat(counts > 1, counts)]
    element_idx = segment_indices(counts[counts > 1])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_elements = int((counts > 1).sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(lengths))
    for start in range(0, n_elements, chunk_size):
        chunk = slice(*np.searchsorted(element_idx, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(lengths), min(chunk_size, n_elements - start)), np.float32
        )
        incidence[row_idx[chunk], element_idx[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
