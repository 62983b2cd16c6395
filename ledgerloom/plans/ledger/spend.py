"""Spend aggregations over journal lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    row_number,
    when,
    xxhash64,
)

from ledgerloom.functions import MONEY_TOTAL, money_sum
from ledgerloom.operators import fill_dashes
from ledgerloom.plans.ledger.journal import journal_rows, usd_lines
from ledgerloom.storage import materialize

# Business-unit hierarchy levels, from coarsest to finest.
HIERARCHY_COLUMNS = ("segment_id", "total_unit_id", "major_unit_id", "business_unit_id")

# Sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def ledger_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly and fiscal year-to-date spend at every level of the business-unit hierarchy."""
    month_keys = ("fiscal_year", "period_name")
    lines = fill_dashes(usd_lines(spark, data_dir), "period_name", *HIERARCHY_COLUMNS)
    # The grouping sets expand each input row five times, so pre-aggregate by business unit first.
    unit_totals = lines.groupBy(*month_keys, *HIERARCHY_COLUMNS).agg(
        count("*").alias("lines"), money_sum("usd").alias("usd")
    )
    grouping_sets = [
        [*month_keys, *HIERARCHY_COLUMNS[:depth]]
        for depth in range(len(HIERARCHY_COLUMNS) + 1)
    ]
    rollup_df = unit_totals.groupingSets(
        grouping_sets, *month_keys, *HIERARCHY_COLUMNS
    ).agg(
        (len(HIERARCHY_COLUMNS) - bit_count(grouping_id())).alias("rollup_level"),
        F.sum("lines").alias("line_count"),
        money_sum("usd").alias("usd_total"),
    )
    running_sum = F.sum("usd_total").over(
        Window.partitionBy("fiscal_year", *HIERARCHY_COLUMNS).orderBy("period_name")
    )
    year_to_date = running_sum.cast(MONEY_TOTAL).alias("usd_year_to_date")
    return rollup_df.select(
        *month_keys,
        "rollup_level",
        *HIERARCHY_COLUMNS,
        "line_count",
        "usd_total",
        year_to_date,
    )


def ledger_owner_top_vendors(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top vendors by spend per budget owner and fiscal year, with the owner's total across all vendors."""
    owner_keys = ["fiscal_year", "budget_owner"]
    lines = fill_dashes(
        usd_lines(spark, data_dir).filter("ap_vendor_number IS NOT NULL"),
        "budget_owner",
    )
    # min() on a string requires a sort-based aggregate, so reduce the row count with a hash aggregate first.
    by_invoice = lines.groupBy(
        *owner_keys, "ap_vendor_number", "ap_vendor_name", "ap_invoice_number"
    )
    vendor_totals = (
        by_invoice.agg(money_sum("usd").alias("usd"))
        .groupBy(*owner_keys, "ap_vendor_number")
        .agg(
            F.min("ap_vendor_name").alias("vendor_name"),
            count_distinct("ap_invoice_number").alias("invoice_count"),
            money_sum("usd").alias("usd_total"),
        )
    )
    vendor_totals = materialize(vendor_totals, "vendor-spend")
    # Filtering on the rank lets Spark push down the limit, so each task shuffles only its top vendors per owner.
    rank = row_number().over(
        Window.partitionBy(owner_keys).orderBy(desc("usd_total"), "ap_vendor_number")
    )
    top_vendors = vendor_totals.withColumn("vendor_rank", rank).filter(
        col("vendor_rank") <= top
    )
    owner_totals = vendor_totals.groupBy(owner_keys).agg(
        money_sum("usd_total").alias("owner_usd_total")
    )
    return top_vendors.join(owner_totals, owner_keys).select(
        *owner_keys,
        "vendor_rank",
        "ap_vendor_number",
        "vendor_name",
        "invoice_count",
        "usd_total",
        "owner_usd_total",
    )


def ledger_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct journals, vendors and purchase orders per fiscal year, by business unit and overall.

    Yearly totals are computed by merging the per-unit HyperLogLog sketches, so the ledger is scanned only once.
    """
    count_columns = {
        "journal_count": "je_number",
        "vendor_count": "ap_vendor_number",
        "order_count": "po_number",
    }
    # HLL sketches ignore empty strings, so hash the values to make sure those are counted.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS).alias(
            name
        )
        for name, column in count_columns.items()
    ]
    unit_keys = ["fiscal_year", "business_unit_id"]
    journal_df = fill_dashes(journal_rows(spark, data_dir), "business_unit_id")
    unit_sketches = journal_df.groupBy(unit_keys).agg(
        count("*").alias("row_count"), *sketches
    )
    estimates = unit_sketches.groupingSets(
        [unit_keys, ["fiscal_year"]], *unit_keys
    ).agg(
        (grouping_id() > 0).alias("is_total"),
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in count_columns
        ),
    )
    return estimates.fillna({"business_unit_id": "All"})
