"""Mix data sources to target weights using capped water-filling. No Python code runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import nest_input_columns, settle, unnest_input_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import POSITION, number_rows

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

DOCS_PER_SLICE = 4096

_DRAW_RANGE = 1 << 62


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    weight = array(*(lit(float(weight)) for weight in weights))[
        (col(POSITION) - 1) % len(weights)
    ]
    return (
        lambda sources: number_rows(sources, ["source"])
        .withColumn("weight", weight)
        .drop(POSITION)
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column: each source's weighted share of ``budget``, capped at ``max_epochs`` times its size.

    Each iteration clamps the sources that exceed their cap and redistributes the remaining budget among the others,
    until no source exceeds its cap. If the budget exceeds the sum of the caps, every source with a positive weight
    is set to its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    level, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (level * weight >= cap)
        num_clamped, clamped_total, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, (budget - (clamped_total or 0.0)) / unclamped_weight)
        prev_num_clamped = num_clamped


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    max_epochs: float = 3,
    budget: float | None = None,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    docs_per_slice: int = DOCS_PER_SLICE,
) -> DataFrame:
    """Add ``size``, ``repeats``, ``taken`` and the source's ``source_size`` and ``target`` to each document.

    ``size`` defaults to the word count of ``text``, and ``budget`` to the sum of all sizes. If a source's target is
    2.4 times its size, every document is included twice. Documents are then included a third time, in a pseudorandom
    order determined by ``seed``, until the total is as close as possible to the target. The error is at most half a
    document, and the result is deterministic regardless of input partitioning.

    A null source is treated like any other. Sources with a null or non-positive weight are not sampled. Null and
    empty texts have size 0 and are not sampled; long texts count in full. Rows with the same source, id and size,
    such as duplicates, each count towards the total and are sampled together. Input columns named like the output
    columns are overwritten.
    """
    size = greatest(word_count("text") if size is None else size.cast("long"), lit(0))
    rows = nest_input_columns(
        docs, key=struct(col(source_col).alias("source")), id=col(id_col), size=size
    )
    rows = rows.withColumn(
        "draw", pmod(xxhash64(lit(seed), "id", "size"), lit(_DRAW_RANGE))
    )
    doc_sizes = settle(rows.select("key", "size", "draw"), "sizes")

    num_slices = ceil(count("*") / docs_per_slice).alias("slices")
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), num_slices
    )
    sources = settle(
        weight_fn(sources.withColumn("source", col("key.source"))), "sources"
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = water_fill(sources, budget, max_epochs).selectExpr(
        "key",
        "source_size",
        "target",
        "slices",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )

    plan = sources.join(_find_cutoff_draws(doc_sizes, sources), "key", "left")
    extra_repeat = coalesce(col("draw") <= col("last_draw"), lit(False)).cast("long")
    repeats = when(col("size") > 0, col("epochs") + extra_repeat).otherwise(0)
    return unnest_input_columns(
        lookup_join(rows, plan, "key", "left"),
        **{name: col(name) for name in ("size", "source_size", "target")},
        repeats=repeats,
        taken=repeats * col("size"),
    )


def _find_cutoff_draws(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``draw`` of the last document in each source's fractional epoch.

    Draws are range-partitioned into slices. Cumulative slice totals identify the slice containing the cutoff, so
    only that slice needs to be sorted.
    """
    remainders = sources.selectExpr(
        "key", "slices", "target - epochs * source_size AS wanted"
    ).filter("wanted > 0")
    sliced = lookup_join(doc_sizes, remainders, "key").withColumn(
        "slice", expr(f"draw DIV ({_DRAW_RANGE} DIV slices)")
    )
    totals = sliced.groupBy("key", "wanted", "slice").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("slice")
    ) - col("size")
    cutoff_slices = totals.withColumn("lacking", col("wanted") - preceding_size).filter(
        "lacking > 0 AND lacking <= size"
    )

    draws = lookup_join(
        sliced, cutoff_slices.select("key", "slice", "lacking"), ["key", "slice"]
    )
    draws = draws.groupBy("key", "lacking", "draw").agg(F.sum("size").alias("size"))
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw")) - col("size") / 2
    )
    candidates = draws.withColumn(
        "fitting", when(midpoint <= col("lacking"), col("draw"))
    )
    return candidates.groupBy("key").agg(
        coalesce(F.max("fitting"), F.min("draw") - 1).alias("last_draw")
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Build the mix by emitting each :func:`plan_mix` row ``repeats`` times, with a 1-based ``epoch`` column."""
    epochs = when(col("repeats") > 0, sequence(lit(1), "repeats"))
    # With a plain explode, the optimiser infers a filter that would recompute every text's word count.
    return plan.withColumn("epoch", explode_outer(epochs)).filter("epoch IS NOT NULL")
