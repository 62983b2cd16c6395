import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc_nulls_last,
    rank,
    row_number,
    shiftright,
)

from ledgerloom import operators as ops
from ledgerloom.functions import HtmlList
from tests.support import assert_rows_equal, make_df, settings

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates of one row, and one team has most of the rows."""
    rng = random.Random(1)
    teams = ["hot", "hot", "b", None]
    names = [None, *"aBcＯ𠮷"]
    values = [
        (rng.choice(teams), rng.choice(names), rng.randrange(9)) for _ in range(600)
    ]
    return make_df(
        spark, values + [("hot", "B", 1)] * 300, "team string, name string, n int"
    ).repartition(6)


def test_sort_is_case_sensitive_with_nulls_last_in_both_directions(spark):
    names_df = make_df(spark, [("b",), (None,), ("B",)], "name string")
    assert [row.name for row in ops.sort_report(names_df, ["name"]).collect()] == [
        "B",
        "b",
        None,
    ]
    assert [
        row.name
        for row in ops.sort_report(names_df, ["name"], descending=["name"]).collect()
    ] == ["b", "B", None]
    assert ops.first_row(names_df, ["name"]).name == "B"
    assert ops.first_row(names_df.limit(0), ["name"]) is None


@pytest.mark.parametrize("by", [[], ["team"]])
def test_positions_equal_row_number(rows, by):
    window = Window.partitionBy(*by).orderBy(
        desc_nulls_last("name"), "n", asc_nulls_last("team")
    )
    numbered_df = ops.number_rows(
        rows, ["name", "n", "team"], descending=["name"], by=by
    )
    assert_rows_equal(
        numbered_df, rows.withColumn("position", row_number().over(window))
    )
    assert ops.number_rows(rows.filter("n < 0"), ["name"], by=by).count() == 0


def test_ties_share_a_rank_across_partitions(rows):
    sort_keys = ["name", "n"]
    ranked_df = ops.with_ranks(
        ops.number_rows(rows, sort_keys), sort_keys, "rank", rows_per_salt=50
    ).drop("position")
    assert_rows_equal(
        ranked_df,
        rows.withColumn(
            "rank", rank().over(Window.orderBy(asc_nulls_last("name"), "n"))
        ),
    )


def test_duplicate_sort_keys_are_spread_across_partitions(spark):
    same_key_df = spark.range(0, 80_000, 1, 8).selectExpr("'same' AS name", "id")
    partition_sizes_df = (
        ops.sort_report(same_key_df, ["name"])
        .groupBy(shiftright("row_order", 33))
        .agg(count("id"), F.max("id"))
    )
    assert max(row[1] for row in partition_sizes_df.collect()) <= 30_000


def test_latest_per_key_treats_null_as_oldest(spark):
    versions_df = make_df(
        spark,
        [(1, None, 9, "x"), (1, 1, 1, None), (None, None, 1, "y")],
        "k int, a int, b int, v string",
    )
    assert_rows_equal(
        ops.latest_per_key(versions_df, ["k"], ["a", "b"]),
        [(1, 1, 1, None), (None, None, 1, "y")],
    )


def test_large_digest_splits_into_bounded_parts_without_data_loss(spark):
    items_df = make_df(
        spark, [("big", n) for n in range(25)] + [("small", 0)], "team string, n int"
    ).repartition(4)
    parts_df = ops.group_digest_html(
        items_df, ["team"], HtmlList("n"), ["n"], descending=["n"], lines_per_part=10
    )
    expected_sizes = [
        ("big", 1, 3, 10),
        ("big", 2, 3, 10),
        ("big", 3, 3, 5),
        ("small", 1, 1, 1),
    ]
    assert_rows_equal(
        parts_df.select("team", "part_no", "part_count", "line_count"), expected_sizes
    )
    assert (
        parts_df.filter("part_no = 3").first().html
        == "<li>4</li><li>3</li><li>2</li><li>1</li><li>0</li></ul>"
    )
    expected_items = "".join(f"<li>{n}</li>" for n in reversed(range(25)))
    joined_df = ops.join_parts(parts_df, ["team"], "html").select(
        "team", "line_count", "html"
    )
    assert_rows_equal(
        joined_df,
        [
            ("big", 25, f"<ul>{expected_items}</ul>"),
            ("small", 1, "<ul><li>0</li></ul>"),
        ],
    )


def test_running_total_accumulates_across_large_position_gaps(spark):
    rows = [
        ("a", -5, 1),
        ("a", 0, 2),
        ("a", 1, 4),
        ("a", 2**40, 8),
        ("a", 2**40 + 3, 16),
        ("b", 2**40, 32),
    ]
    totals_df = ops.running_total(
        make_df(spark, rows, "file string, place long, n int"),
        "n",
        ["file"],
        "place",
        "before",
    )
    assert_rows_equal(
        totals_df.select("n", "before"),
        [(1, 0), (2, 1), (4, 3), (8, 7), (16, 15), (32, 0)],
    )


def test_numbered_rows_stay_in_sorted_runs_when_offsets_are_not_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = ops.number_rows(
            spark.range(3000).selectExpr("id", "id % 3 AS team"), ["id"], by=["team"]
        ).collect()
    assert all(row.position == row.id // 3 + 1 for row in rows)
    assert (
        sum(
            next_row.position != row.position + 1
            for row, next_row in zip(rows, rows[1:])
        )
        < 12
    )
