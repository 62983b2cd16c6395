"""Extract the main text of web pages by wrapper induction.

Pages from the same host share templates. Their *layouts* (DOM trees without text) are merged into a *wrapper* by
simple tree matching (Yang, 1991), with unmatched nodes added as optional parts (Zhai and Liu, 2005). A wrapper slot
whose text repeats across pages is classified as template. The region with most of the variable text is the content.
Elements marked up as menus, ads or similar boilerplate are never content, even though their text also varies.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    length,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.dom import (
    CONTENT_TAGS,
    MAX_DEPTH,
    LAYOUT_TAGS,
    TEXT,
    Node,
    parse_page,
)
from ledgerloom.llm.frames import settle, utf8_bytes
from ledgerloom.llm.url_lists import url_host
from ledgerloom.operators.joins import lookup_join

PAGES_PER_WRAPPER = 64

_BYTES_PER_WRAPPER = 16 << 20
_BITS_PER_MERGE = 4  # each merge level combines the wrappers of up to 2 ** 4 groups
_ROWS_PER_BATCH = 64
_LARGEST_TABLE = 10_000  # max cells in the tree matching DP table; above this, only single rows are kept in memory
_CACHED_SIZES = (
    1 << 24
)  # max cached match sizes for wide sibling lists; evicted entries are recomputed on demand
_CONSTANT_TEXT_WEIGHT = 0.05  # weight of template text; nonzero so that duplicate pages still have a content region
_LINE_PAGES, _LINE_SHARE = (
    8,
    0.9,
)  # min page count and fraction for a line in a variable slot to count as template
_MENU_LINK_DENSITY = 0.8
_OUTLINE_SCHEMA = """layout string, shape string, content long,
    nodes array<struct<size: long, value: long, lines: array<struct<line: long, length: int>>>>"""


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    pages_per_wrapper: int = PAGES_PER_WRAPPER,
) -> DataFrame:
    """Return one row per input page with its id, URL, ``text`` (one line per article block) and ``n_chars``.

    One wrapper is built per host, and template text is detected across all of the host's pages. ``pages_per_wrapper``
    is the approximate number of distinct layouts aligned per group before the groups' wrappers are merged; it only
    partitions the work and does not affect the output. Duplicate pages count once, so their article is not mistaken
    for template text. A page with no host, or the only page of its host, is classified from its markup alone. Null,
    empty and textless HTML yield an empty string, malformed markup is parsed on a best-effort basis, and there is no
    page size limit. Duplicate rows and null ids are preserved.
    """
    rows = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        utf8_bytes(html_col).alias("html"),
    )
    rows = rows.withColumn("host", coalesce(url_host("url"), lit("")))
    with_host = rows.where("host != ''").select("host", "html")
    outlines = settle(
        _map_rows(with_host, _build_outline, ["html"], _OUTLINE_SCHEMA), "outlines"
    )
    wrappers, slot_mapping = _build_host_wrappers(outlines, pages_per_wrapper)
    classified = slot_mapping.join(
        _classify_slots(outlines, wrappers, slot_mapping), ["host", "slot"]
    )
    verdict = struct("place", "weight", "constant", "constant_lines")
    verdicts = classified.groupBy("host", "layout").agg(
        sort_array(collect_list(verdict)).alias("verdicts")
    )

    # Re-parse the pages to avoid materializing their text.
    parsed = _map_rows(
        rows, _serialize_page, ["html"], "layout string, shape string, leaves string"
    )
    parsed = lookup_join(parsed, verdicts, ["host", "layout"], "left").drop(
        "host", "layout"
    )
    return _map_rows(
        parsed, _extract_serialized_text, ["shape", "leaves", "verdicts"], "text string"
    ).select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        "text",
        length("text").cast("long").alias("n_chars"),
    )


def _map_rows(
    df: DataFrame, func: Callable[..., tuple], input_cols: list[str], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and replace them with the columns defined by ``output_ddl``."""
    passthrough = df.drop(*input_cols).schema
    output = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                results = map(func, *(chunk[name].to_pylist() for name in input_cols))
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*results), arrow_types)
                ]
                yield pa.record_batch(
                    chunk.select(passthrough.names).columns + columns,
                    names=passthrough.names + output.names,
                )

    return df.mapInArrow(map_batches, StructType(passthrough.fields + output.fields))


def _build_host_wrappers(
    outlines: DataFrame, layouts_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return each host's wrapper ``shape`` and a mapping from each layout's node index (``place``) to its ``slot``.

    Nodes and slots are numbered in document order. Layouts are grouped by digest prefix, and each merge level uses
    a shorter prefix until one wrapper per host remains.
    """

    def merge_group(table: pa.Table) -> pa.Table:
        shapes = dict(zip(table["wrapper"].to_pylist(), table["shape"].to_pylist()))
        (wrapper, slots_by_digest), min_digest = _merge_shapes(shapes), min(shapes)
        slot_ids = {slot: index for index, slot in enumerate(wrapper.walk())}
        new_columns = {
            "merged": pa.array([min_digest] * len(shapes)),
            "slots": pa.array(
                [[slot_ids[slot] for slot in slots_by_digest[key]] for key in shapes],
                pa.list_(pa.int32()),
            ),
            "shape": pa.array(
                [
                    _serialize_shape(wrapper) if key == min_digest else None
                    for key in shapes
                ],
                pa.string(),
            ),
        }
        return pa.table(
            {name: table[name] for name in ("host", "bits", "wrapper")} | new_columns
        )

    layouts = settle(
        outlines.select("host", col("layout").alias("wrapper"), "shape").distinct(),
        "layouts",
    )
    num_groups = greatest(
        F.count("*") / layouts_per_group, F.sum(length("shape")) / _BYTES_PER_WRAPPER
    )
    large_hosts = (
        layouts.groupBy("host")
        .agg(ceil(log2(num_groups)).cast("int").alias("bits"))
        .where("bits > 0")
    )
    max_bits = large_hosts.agg(F.max("bits")).first()[0] or 0
    wrappers = lookup_join(layouts, large_hosts, "host", "left").fillna({"bits": 0})
    slot_mapping = None
    group_key = expr(
        "shiftright(cast(conv(left(wrapper, 15), 16, 10) AS long), 60 - bits)"
    )
    schema = "host string, bits int, wrapper string, merged string, slots array<int>, shape string"
    for _ in range(0, max_bits + _BITS_PER_MERGE, _BITS_PER_MERGE):
        level = (
            wrappers.withColumn("group", group_key)
            .groupBy("host", "group")
            .applyInArrow(merge_group, schema)
        )
        level = settle(level, "wrappers")
        level_mapping = level.select(
            "host", "wrapper", "merged", posexplode("slots").alias("before", "slot")
        )
        if slot_mapping is None:
            slot_mapping = level_mapping.withColumnsRenamed(
                {"wrapper": "layout", "before": "place"}
            )
        else:
            slot_mapping = slot_mapping.withColumnsRenamed(
                {"merged": "wrapper", "slot": "before"}
            )
            slot_mapping = slot_mapping.join(
                level_mapping, ["host", "wrapper", "before"]
            ).drop("wrapper", "before")
        next_bits = greatest(col("bits") - _BITS_PER_MERGE, lit(0)).alias("bits")
        wrappers = level.where("wrapper = merged").select(
            "host", "wrapper", "shape", next_bits
        )
    return wrappers.select("host", "shape"), settle(
        slot_mapping.drop("merged"), "places"
    )


def _classify_slots(
    outlines: DataFrame, wrappers: DataFrame, slot_mapping: DataFrame
) -> DataFrame:
    """Classify slots like :meth:`Slot.judge`, using aggregations that never collect a host's pages in one task."""
    slot_key = ["host", "slot"]
    nodes = outlines.select(
        "host", "layout", "content", posexplode("nodes").alias("place", "node")
    )
    deduped = (
        nodes.join(slot_mapping, ["host", "layout", "place"])
        .groupBy(*slot_key, "content")
        .agg(F.max("node").alias("node"))
    )
    values = deduped.groupBy(*slot_key, col("node.value").alias("value")).agg(
        F.count("*").alias("pages"),
        F.sum("node.size").alias("size"),
        first("node.lines").alias("lines"),
    )
    values = settle(values, "slot-values")
    repeated_pages = F.sum(
        when(col("value").isNotNull() & (col("pages") > 1), col("pages")).otherwise(0)
    )
    totals = values.groupBy(*slot_key).agg(
        (2 * repeated_pages > F.sum("pages")).alias("constant"),
        F.sum("pages").alias("pages"),
        F.sum("size").alias("size"),
        F.count("value").alias("n_values"),
    )
    totals = settle(totals, "slot-totals")

    line_counts = (
        values.select(*slot_key, inline("lines"))
        .groupBy(*slot_key, "line", "length")
        .count()
    )
    line_counts = line_counts.where(col("count") >= _LINE_PAGES).join(totals, slot_key)
    recurring = (
        line_counts.where(col("count") >= _LINE_SHARE * col("n_values"))
        .groupBy(*slot_key, "size", "pages")
        .agg(
            collect_list("line").alias("constant_lines"),
            F.sum("length").alias("recurring_size"),
        )
        .where("4 * recurring_size < size / pages")
        .select(*slot_key, "constant_lines")
    )

    paths = _map_rows(wrappers, _slot_paths, ["shape"], "paths array<array<int>>")
    paths = paths.select("host", posexplode("paths").alias("slot", "path"))
    descendants = totals.join(paths, slot_key).select(
        "host", explode("path").alias("slot"), "constant", "size"
    )
    variable_size, constant_size = (
        expr(f"coalesce(sum(size) FILTER (WHERE {cond}), 0)")
        for cond in ("!constant", "constant")
    )
    subtree_sizes = descendants.groupBy(*slot_key).agg(
        (variable_size + _CONSTANT_TEXT_WEIGHT * constant_size).alias("amount")
    )
    classified = totals.join(subtree_sizes, slot_key).join(recurring, slot_key, "left")
    return settle(
        classified.selectExpr(
            *slot_key, "amount / pages AS weight", "constant", "constant_lines"
        ),
        "slots",
    )


def _build_outline(source: bytes) -> tuple:
    """Summarize a page for slot classification, replacing its text with hashes."""

    def summarize_leaf(leaf: Node) -> tuple:
        return *_leaf_size_and_hash(leaf), [
            (_hash_lines([line]), len(line)) for line in dict.fromkeys(leaf.lines)
        ]

    tree = _remove_boilerplate(parse_page(source.decode("utf-8", "replace")))
    shape = _serialize_shape(tree)
    return (
        _shape_digest(shape),
        shape,
        _content_hash(tree),
        [summarize_leaf(node) if node.lines else None for node in tree.walk()],
    )


def _serialize_page(source: bytes) -> tuple[str, str, str]:
    """Return a page's layout digest, serialized shape and JSON-encoded leaf contents."""
    tree = _remove_boilerplate(parse_page(source.decode("utf-8", "replace")))
    shape = _serialize_shape(tree)
    leaves = [
        (node.lines, node.headlines, node.link_size)
        for node in tree.walk()
        if node.lines
    ]
    return _shape_digest(shape), shape, json.dumps(leaves, ensure_ascii=False)


def _extract_serialized_text(
    shape: str, leaves: str, verdicts: list[dict] | None
) -> tuple[str]:
    """Extract the main text of a serialized page. If ``verdicts`` is null, classify the page on its own."""
    nodes = _deserialize_shape(shape, Node)
    for leaf, leaf_data in zip(
        (node for node in nodes if node.tag == TEXT), json.loads(leaves), strict=True
    ):
        leaf.lines, leaf.headlines, leaf.link_size = leaf_data
    if verdicts is None:
        return (_extract_tree_texts(nodes[:1])[0],)
    slots = {}
    for node, verdict in zip(nodes, verdicts, strict=True):
        slots[node] = Slot(
            node.tag, node.name, constant=verdict["constant"], weight=verdict["weight"]
        )
        if hashes := set(verdict["constant_lines"] or ()):
            slots[node].constant_lines = frozenset(
                line for line in node.lines if _hash_lines([line]) in hashes
            )
    return ("\n".join(_article_lines(nodes[0], slots)),)


def _slot_paths(shape: str) -> tuple[list[list[int]]]:
    """Return the path from the root to each slot of a wrapper, as a list of slot indices."""
    parent_paths, paths = {}, []
    for index, slot in enumerate(_deserialize_shape(shape, Slot)):
        paths.append([*parent_paths.pop(slot, ()), index])
        parent_paths |= dict.fromkeys(slot.children, paths[-1])
    return (paths,)


@dataclass(eq=False)
class Slot:
    """A wrapper node and the page nodes aligned to it."""

    tag: str
    name: str
    children: list[Slot] = field(default_factory=list)
    held: dict[int, Node] = field(
        default_factory=dict
    )  # keyed by page content hash, so duplicate pages count once
    constant: bool = False
    constant_lines: frozenset[str] = frozenset()
    weight: float = 0.0  # average amount of variable text per page in this subtree

    walk = Node.walk

    def judge(self) -> Counter[bool]:
        """Classify template text in this subtree and return text sizes keyed by whether the text is constant."""
        sizes, num_pages = Counter(), len(self.held)
        for child in self.children:
            sizes.update(child.judge())
        if self.tag == TEXT:
            values = Counter(tuple(leaf.lines) for leaf in self.held.values())
            self.constant = (
                2 * sum(count for count in values.values() if count > 1) > num_pages
            )
            sizes[self.constant] = size = sum(
                _text_length(leaf) - leaf.link_size for leaf in self.held.values()
            )
            line_counts = Counter(line for value in values for line in set(value))
            recurring = {
                line
                for line, count in line_counts.items()
                if count >= max(_LINE_PAGES, _LINE_SHARE * len(values))
            }
            # If much of the text recurs, the pages are versions of one article and the lines are not template text.
            if 4 * sum(map(len, recurring)) < size / num_pages:
                self.constant_lines = frozenset(recurring)
        self.weight = (sizes[False] + _CONSTANT_TEXT_WEIGHT * sizes[True]) / num_pages
        return sizes


def extract_host_texts(sources: list[str]) -> list[str]:
    """Extract the main text of each page from a single host. Input order does not affect the extracted text."""
    trees = {source: _remove_boilerplate(parse_page(source)) for source in set(sources)}
    texts = dict(zip(trees, _extract_tree_texts(list(trees.values())))) if trees else {}
    return [texts[source] for source in sources]


def _extract_tree_texts(trees: list[Node]) -> list[str]:
    shapes = [_serialize_shape(tree) for tree in trees]
    slots = {}
    wrapper, slots_by_digest = _merge_shapes(
        {_shape_digest(shape): shape for shape in shapes}
    )
    for tree, shape in zip(trees, shapes):
        content_hash = _content_hash(tree)
        for node, slot in zip(tree.walk(), slots_by_digest[_shape_digest(shape)]):
            slots[node] = slot
            if slot.held.setdefault(content_hash, node) is not node and node.lines:
                slot.held[content_hash] = max(
                    slot.held[content_hash], node, key=_leaf_size_and_hash
                )
    wrapper.judge()
    return ["\n".join(_article_lines(tree, slots)) for tree in trees]


def _serialize_shape(tree: Slot | Node) -> str:
    """Serialize a tree without its text, as each node's label and child count in document order."""
    return json.dumps(
        [(node.tag, node.name, len(node.children)) for node in tree.walk()],
        separators=(",", ":"),
    )


def _deserialize_shape(shape: str, node_cls: type[Slot] | type[Node]) -> list:
    """Build a tree from a serialized shape and return its nodes in document order."""
    nodes, parents = [], []
    for tag, name, num_children in json.loads(shape):
        nodes.append(node_cls(tag, name))
        if parents:
            parents.pop().children.append(nodes[-1])
        parents += nodes[-1:] * num_children
    return nodes


def _shape_digest(shape: str) -> str:
    return blake2b(shape.encode(), digest_size=16).hexdigest()


def _hash_lines(lines: Iterable[str]) -> int:
    text = "\n".join(lines).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(text, digest_size=8).digest(), signed=True)


def _content_hash(tree: Node) -> int:
    return _hash_lines(line for node in tree.walk() for line in node.lines)


def _leaf_size_and_hash(leaf: Node) -> tuple[int, int]:
    return _text_length(leaf) - leaf.link_size, _hash_lines(leaf.lines)


def _text_length(node: Node) -> int:
    return sum(len(line) for descendant in node.walk() for line in descendant.lines)


def _remove_boilerplate(root: Node) -> Node:
    """Remove nodes flagged as boilerplate, keeping article headlines and containers that enclose the content.

    Beyond ``MAX_DEPTH``, only the outermost main and article elements stay nested. Other elements are flattened by
    moving their leaves to the nearest retained ancestor, which keeps the tree shallow enough for recursion.
    """
    sizes, subtree_tags = {}, {}
    for node in reversed(list(root.walk())):
        sizes[node], subtree_tags[node] = sum(map(len, node.lines)), (
            {"h1"} if node.headlines else {node.tag} & CONTENT_TAGS
        )
        for child in node.children:
            sizes[node] += sizes[child]
            subtree_tags[node] |= subtree_tags[child]

    def is_content_container(node: Node) -> bool:
        if "main" in subtree_tags[node]:
            return True
        if node.tag in LAYOUT_TAGS or node.tag == "form":
            return "h1" in subtree_tags[node] and (
                "article" in subtree_tags[node] or 2 * sizes[node] > sizes[root]
            )
        return False

    stack, root.children = [
        (child, root, 1, False) for child in reversed(root.children)
    ], []
    while stack:
        node, parent, depth, in_article = stack.pop()
        if not node.furniture or is_content_container(node):
            children, node.children = node.children, []
            is_outermost = node.tag in CONTENT_TAGS and parent.tag not in (
                node.tag,
                "article",
            )
            if depth < MAX_DEPTH or node.tag == TEXT or is_outermost:
                parent.children.append(node)
                parent = node
            stack += [
                (child, parent, depth + 1, in_article or node.tag in CONTENT_TAGS)
                for child in reversed(children)
            ]
        elif in_article and (
            headlines := [
                line for descendant in node.walk() for line in descendant.headlines
            ]
        ):
            parent.children.append(Node(TEXT, lines=headlines, headlines=headlines))
    return root


def match_trees(slot: Slot | Node, node: Node) -> tuple[int, list]:
    """Compute the maximum number of node pairs that preserve labels, ancestry and sibling order (simple tree matching).

    Also returns the child alignment as a list of (index in ``slot``, index in ``node``, nested child alignment).
    """
    if (slot.tag, slot.name) != (node.tag, node.name):
        return 0, []
    left_nodes = slot.children
    right_nodes = node.children
    if len(left_nodes) * len(right_nodes) > _LARGEST_TABLE:
        return _match_hirschberg(left_nodes, right_nodes)

    matches = [
        [match_trees(left, right) for right in right_nodes] for left in left_nodes
    ]
    scores = [[0] * (len(right_nodes) + 1) for _ in range(len(left_nodes) + 1)]
    for i in reversed(range(len(left_nodes))):
        row, next_row = scores[i], scores[i + 1]
        for j in reversed(range(len(right_nodes))):
            row[j] = max(next_row[j], row[j + 1], next_row[j + 1] + matches[i][j][0])
    pairs, i, j = [], 0, 0
    while scores[i][j]:
        size, child_pairs = matches[i][j]
        if size and scores[i][j] == scores[i + 1][j + 1] + size:
            pairs.append((i, j, child_pairs))
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return 1 + scores[0][0], pairs


def _match_hirschberg(left_nodes: list, right_nodes: list) -> tuple[int, list]:
    """Align two child lists like :func:`match_trees`, still optimally but in linear memory (Hirschberg, 1975)."""
    left_indices, left_shape_ids, left_samples = _find_match_candidates(
        left_nodes, right_nodes
    )
    right_indices, right_shape_ids, right_samples = _find_match_candidates(
        right_nodes, left_nodes
    )
    node_counts = {
        node: sum(1 for _ in node.walk()) for node in left_samples + right_samples
    }
    shape_ids_by_label = defaultdict(list)
    for shape_id, node in enumerate(right_samples):
        shape_ids_by_label[node.tag, node.name].append(shape_id)
    cached_match = lru_cache(len(left_indices) + len(right_indices))(match_trees)

    def match_shapes(left_shape_id: int, right_shape_id: int) -> tuple[int, list]:
        left = left_samples[left_shape_id]
        right = right_samples[right_shape_id]
        # Cache large pairs: matching once to score and again to align would double the work at each level of wide lists.
        return (
            cached_match
            if node_counts[left] * node_counts[right] > _LARGEST_TABLE
            else match_trees
        )(left, right)

    @lru_cache(_CACHED_SIZES // (len(right_samples) + 1))
    def compute_match_sizes(left_shape_id: int) -> np.ndarray:
        sizes = np.zeros(len(right_samples), np.int32)
        node = left_samples[left_shape_id]
        for shape_id in shape_ids_by_label[node.tag, node.name]:
            sizes[shape_id] = match_shapes(left_shape_id, shape_id)[0]
        return sizes

    def compute_last_row(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(columns) + 1, np.int32)
        for shape_id in rows.tolist():
            scores[1:] = np.maximum.accumulate(
                np.maximum(
                    scores[1:], scores[:-1] + compute_match_sizes(shape_id)[columns]
                )
            )
        return scores

    total = 1
    pairs = []
    stack = [(0, len(left_shape_ids), 0, len(right_shape_ids))]
    while stack:
        top, bottom, start, end = stack.pop()
        if start == end:
            continue
        columns, middle = right_shape_ids[start:end], (top + bottom + 1) // 2
        upper_scores = compute_last_row(left_shape_ids[top:middle], columns)
        if middle < bottom:
            split_scores = (
                upper_scores
                + compute_last_row(left_shape_ids[middle:bottom][::-1], columns[::-1])[
                    ::-1
                ]
            )
            # Break ties by choosing the split that pairs siblings earliest.
            split = start + int(
                np.where(split_scores == split_scores.max(), upper_scores, -1).argmax()
            )
            stack += [(middle, bottom, split, end), (top, middle, start, split)]
        elif upper_scores[-1]:
            column = start + int(upper_scores.argmax()) - 1
            size, child_pairs = match_shapes(
                left_shape_ids[top], right_shape_ids[column]
            )
            total += size
            pairs.append((left_indices[top], right_indices[column], child_pairs))
    return total, pairs


def _find_match_candidates(
    nodes: list, other_nodes: list
) -> tuple[list[int], np.ndarray, list]:
    """Return the indices of nodes whose label occurs in ``other_nodes``, their shape ids, and one node per shape."""
    labels = {(other.tag, other.name) for other in other_nodes}
    indices = [i for i, node in enumerate(nodes) if (node.tag, node.name) in labels]
    samples = {}
    shape_ids = [
        samples.setdefault(_serialize_shape(nodes[i]), (len(samples), nodes[i]))[0]
        for i in indices
    ]
    return indices, np.array(shape_ids, np.intp), [node for _, node in samples.values()]


def _merge_shapes(shapes: dict[str, str]) -> tuple[Slot, dict[str, list[Slot]]]:
    """Merge shapes keyed by digest into one wrapper, and return it with the slots that each shape's nodes map to.

    Shapes with the longest common digest prefix are merged first, so the wrapper is the same whether it is built in
    one pass or from the wrappers of groups partitioned by digest prefix.
    """
    slots_by_digest = {
        key: _deserialize_shape(shape, Slot) for key, shape in shapes.items()
    }
    merged_into = {}

    def merge_by_prefix(keys: list[str]) -> Slot:
        if len(keys) == 1:
            return slots_by_digest[keys[0]][0]
        split_bit = (int(keys[0], 16) ^ int(keys[-1], 16)).bit_length() - 1
        split = bisect_left(keys, 1, key=lambda key: int(key, 16) >> split_bit & 1)
        left = merge_by_prefix(keys[:split])
        right = merge_by_prefix(keys[split:])
        _merge_slot(left, right, match_trees(left, right)[1], merged_into)
        return left

    wrapper = merge_by_prefix(sorted(shapes))
    for slot in reversed(merged_into):
        merged_into[slot] = merged_into.get(merged_into[slot], merged_into[slot])
    return wrapper, {
        key: [merged_into.get(slot, slot) for slot in slots]
        for key, slots in slots_by_digest.items()
    }


def _merge_slot(
    slot: Slot, other: Slot, pairs: list, merged_into: dict[Slot, Slot]
) -> None:
    """Merge ``other`` into ``slot`` in place. Unmatched children remain separate slots next to their siblings."""
    merged_into[other] = slot
    matches = {right: (left, child_pairs) for left, right, child_pairs in pairs}
    merged, next_left = [], 0
    for right, child in enumerate(other.children):
        left, child_pairs = matches.get(right, (None, []))
        if left is None:
            merged.append(child)
        else:
            merged += slot.children[next_left : left + 1]
            next_left = left + 1
            _merge_slot(merged[-1], child, child_pairs, merged_into)
    slot.children = merged + slot.children[next_left:]


def _find_content_region(tree: Node, slots: dict[Node, Slot]) -> Node:
    """Return the page's main article element, or else the innermost container with most of the variable text."""

    def score_article(node: Node) -> tuple[bool, float]:
        return (
            any(descendant.headlines for descendant in node.walk()),
            slots[node].weight,
        )

    article = max(
        (node for node in tree.walk() if node.tag == "article"),
        key=score_article,
        default=None,
    )
    if article and (
        score_article(article)[0] or 2 * slots[article].weight > slots[tree].weight
    ):
        return article
    region = tree
    while region.children:
        heaviest = max(region.children, key=lambda child: slots[child].weight)
        siblings = [child for child in region.children if child is not heaviest]
        has_same_label_sibling = any(
            (sibling.tag, sibling.name) == (heaviest.tag, heaviest.name)
            for sibling in siblings
        )
        has_sibling_text = any(
            len(sibling.lines) > 1 and not slots[sibling].constant
            for sibling in siblings
        )
        if (
            heaviest.tag not in LAYOUT_TAGS | {"form"}
            or 2 * slots[heaviest].weight <= slots[region].weight
            or (has_same_label_sibling and (heaviest.name or heaviest.tag == "section"))
            or has_sibling_text
        ):
            break
        region = heaviest
    return region


def _article_lines(tree: Node, slots: dict[Node, Slot]) -> list[str]:
    region = _find_content_region(tree, slots)
    leaves = [node for node in region.walk() if node.lines]
    body = max(
        leaves, key=lambda leaf: _text_length(leaf) - leaf.link_size, default=None
    )

    def is_content(leaf: Node) -> bool:
        if slots[leaf].constant:
            # Apart from headlines, constant text only counts as content when the entire article is constant.
            return bool(leaf.headlines) or all(
                slots[other].constant for other in leaves
            )
        return (
            leaf is body
            or bool(leaf.headlines)
            or leaf.link_size < _MENU_LINK_DENSITY * _text_length(leaf)
        )

    lines = [
        line
        for leaf in filter(is_content, leaves)
        for line in leaf.lines
        if line not in slots[leaf].constant_lines or line in leaf.headlines
    ]
    return (
        lines
        if any(leaf.headlines for leaf in leaves)
        else _find_preceding_headline(region, tree, slots) + lines
    )


def _find_preceding_headline(
    region: Node, tree: Node, slots: dict[Node, Slot]
) -> list[str]:
    """Return the last non-template headline before the region, for layouts that separate it from the body."""
    headline = []
    for node in tree.walk():
        if node is region:
            break
        if node.headlines and not slots[node].constant:
            headline = node.headlines[-1:]
    return headline
