"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer doubling: each iteration doubles the distance covered from each node, so
a hierarchy of depth d takes about log2(d) iterations, each keeping one row per node. Joins are
salted to handle the skew caused by ancestors with very many descendants.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ledgerloom.operators.joins import append_pages, salted_join
from ledgerloom.storage import materialize_observed


def trace_chains(edges: DataFrame, levels: int) -> DataFrame:
    """Trace the ancestor chain of each ``node`` through ``parent``. Nodes must be unique.

    ``outcome`` is ``top`` if the chain ends at a root, ``broken`` if it ends at a node whose parent
    is missing, and ``loop`` if it enters a cycle. ``depth`` is the number of hops to the terminal node,
    and ``summit`` lists that node and the ``levels`` nodes below it. Both are null for cycles.
    """
    chains = edges.selectExpr(
        "node",
        "parent AS next",
        "1L AS length",
        "array(node) AS summit",
        "if(parent IS NULL, 'top', NULL) AS outcome",
    )
    resolved: list[DataFrame] = []
    for iteration in count(1):
        ancestor_chains = append_pages(*resolved, chains).selectExpr(
            "node AS next", "struct(*) AS ahead"
        )
        resolved.append(chains.filter("outcome IS NOT NULL"))
        extended = salted_join(
            chains.filter("outcome IS NULL"), ancestor_chains, "next", "left"
        )
        chains, metrics = materialize_observed(
            extended.selectExpr(
                "node",
                "ahead.next",
                "length + coalesce(ahead.length, 0) AS length",
                f"coalesce(slice(concat(ahead.summit, summit), 1, {levels + 1}), summit) AS summit",
                "if(ahead IS NULL, 'broken', ahead.outcome) AS outcome",
            ),
            "chains",
            open=expr("count_if(outcome IS NULL)"),
            longest_ended=expr("max(if(outcome IS NULL, 0, length))"),
        )
        # A terminating chain contains a terminating chain of every shorter length. So if none reached
        # the maximum length this iteration can resolve, all unresolved chains lead into cycles.
        if not metrics["open"] or metrics["longest_ended"] < 2**iteration - 1:
            break
    return append_pages(*resolved, chains).selectExpr(
        "node",
        "coalesce(outcome, 'loop') AS outcome",
        "if(outcome IS NULL, NULL, CAST(length - 1 AS INT)) AS depth",
        "if(outcome IS NULL, NULL, summit) AS summit",
    )


def subtree_totals(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null ``measures`` over each ``node`` and its descendants via ``parent``. Nodes must be unique.

    Each node is counted once. Nodes in a cycle are all reachable from one another, so each gets the
    total of the cycle and all of its descendants.
    """
    dtypes = dict(edges.dtypes)
    # For the nodes fewer than ``span`` hops below each node, track their totals, maximum distance
    # (``height``) and minimum node id (``least``). ``next`` is the ancestor ``span`` hops above.
    state = edges.selectExpr(
        "node", "parent AS next", "0L AS height", "node AS least", *measures
    )
    span = 1
    while True:
        by_ancestor = state.filter("next IS NOT NULL").groupBy(
            col("next").alias("node")
        )
        sum_exprs = ", ".join(f"sum({name}) AS {name}" for name in measures)
        descendant_aggs = by_ancestor.agg(
            expr(
                f"struct(max(height) AS height, min(least) AS least, {sum_exprs}) AS inflow"
            )
        )
        ancestor_pointers = state.selectExpr("node AS next", "next AS after")
        # Nodes with no remaining ancestor join to themselves to avoid skew on the null key.
        joined = state.join(descendant_aggs, "node", "left").withColumn(
            "next", coalesce("next", "node")
        )
        joined = salted_join(joined, ancestor_pointers, "next", "left")
        max_height = 2 * span - 1
        state, metrics = materialize_observed(
            joined.selectExpr(
                "node",
                "after AS next",
                f"coalesce(inflow.height + {span}, height) AS height",
                "least(least, inflow.least) AS least",
                "inflow.least < least AS relabelled",
                *(
                    f"CAST({name} + coalesce(inflow.{name}, 0) AS {dtypes[name]}) AS {name}"
                    for name in measures
                ),
            ),
            "subtrees",
            growing=expr(f"count_if(height = {max_height})"),
            unsettled=expr(
                f"count_if(height = {max_height - 1} OR height = {max_height} AND relabelled)"
            ),
        )
        span *= 2
        # Finite heights are contiguous, so if no node has height ``max_height - 1``, those still growing
        # are in cycles. Once the ``least`` labels converge, all nodes in a cycle share one label.
        if not metrics["growing"] or not metrics["unsettled"]:
            break

    acyclic_totals = state.filter(f"height < {max_height}").select("node", *measures)
    if not metrics["growing"]:
        return acyclic_totals
    cycle_nodes = state.filter(f"height = {max_height}").select("node", "least")
    component_nodes = salted_join(
        state.select("node", "next"),
        cycle_nodes.withColumnRenamed("node", "next"),
        "next",
    )
    component_nodes = component_nodes.join(edges, "node")
    cycle_totals = component_nodes.groupBy("least").agg(
        *(F.sum(name).cast(dtypes[name]).alias(name) for name in measures)
    )
    return acyclic_totals.unionByName(
        salted_join(cycle_nodes, cycle_totals, "least").drop("least")
    )
