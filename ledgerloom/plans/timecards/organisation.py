"""The reporting hierarchy behind the leader columns, derived from employee-supervisor edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerloom.functions import amount_or_zero, money_sum
from ledgerloom.operators import subtree_totals, trace_chains
from ledgerloom.plans.timecards.cards import load_timecards
from ledgerloom.sources import load_table
from ledgerloom.storage import materialize

LEADER_LEVELS = 3


def _load_reporting_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "employees").selectExpr(
        "employee_num AS node", "supervisor_num AS parent"
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's first three leader levels and whether their chain is valid, broken or cyclic."""
    return trace_chains(
        _load_reporting_edges(spark, data_dir), LEADER_LEVELS
    ).selectExpr(
        "node AS employee_num",
        "outcome",
        "get(summit, 0) AS root_num",
        "depth AS chain_depth",
        *(
            f"get(summit, {level}) AS leader_l{level}_num"
            for level in range(1, LEADER_LEVELS + 1)
        ),
    )


def org_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and booked hours over each employee's entire reporting subtree."""
    edges = _load_reporting_edges(spark, data_dir)
    by_employee = load_timecards(spark, data_dir).groupBy(
        col("employee_num").alias("node")
    )
    hours = by_employee.agg(
        money_sum(amount_or_zero("measure_value")).alias("own_hours")
    )
    by_supervisor = edges.filter("parent != node").groupBy(col("parent").alias("node"))
    staff = edges.join(hours, "node", "left").join(
        by_supervisor.agg(count("*").alias("direct_reports")), "node", "left"
    )
    staff = materialize(staff.fillna(0, ["own_hours", "direct_reports"]), "staff")
    node_values = staff.selectExpr(
        "node", "parent", "1L AS org_size", "own_hours AS org_hours"
    )
    totals = staff.join(subtree_totals(node_values, ["org_size", "org_hours"]), "node")
    return totals.selectExpr(
        "node AS employee_num", "direct_reports", "org_size", "own_hours", "org_hours"
    )
