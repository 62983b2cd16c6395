"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, long paths shorten geometrically, and a high-degree node's neighbours are only aggregated or used
in salted joins, never collected in one task. Converged components can be excluded from later iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from ledgerloom.operators.joins import (
    append_pages,
    coalesce_small_output,
    lookup_side,
    salted_join,
)
from ledgerloom.storage import materialize, materialize_observed

FINISHED_EDGES_THRESHOLD = 1 << 20


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = salted_join(
        edges, lookup_side(_min_neighbours(edges, "low")), "low", "left"
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, lookup_side(_min_neighbours(edges, "high")), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def _split_finished_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into finished and active. A star is a complete component if no moved edge touches its centre."""
    active_nodes = edges.filter("moved").select(
        explode(array("high", "low")).alias("low"), lit(True).alias("busy")
    )
    flagged = salted_join(
        edges.drop("moved"), lookup_side(active_nodes.distinct()), "low", "left"
    )
    flagged = materialize(coalesce_small_output(flagged), "links")
    return flagged.filter("busy IS NULL"), flagged.filter("busy")


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    split_threshold: int = FINISHED_EDGES_THRESHOLD,
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    Isolated nodes and each component's minimum node have no row. Finished components are split off after an iteration
    that leaves more than ``split_threshold`` edges unchanged, which doesn't affect the result.
    """
    non_loop_edges = edges.filter(f"{src_col} != {dst_col}")
    edges = non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(coalesce_small_output(edges.distinct()), "links")
    finished_dfs = []
    while True:
        contracted = _small_star(_large_star(edges.select("high", "low")))
        deduplicated = contracted.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_observed(
            coalesce_small_output(deduplicated),
            "links",
            moved=count_if("moved"),
            all=count("*"),
        )
        if not metrics["moved"]:
            return append_pages(*finished_dfs, edges).selectExpr(
                "high AS node", "low AS component"
            )
        # Splitting costs an extra write, so it is only worthwhile when most edges are unchanged.
        if metrics["all"] - metrics["moved"] > max(metrics["moved"], split_threshold):
            finished_edges, edges = _split_finished_edges(edges)
            finished_dfs.append(finished_edges)
