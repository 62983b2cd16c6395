from pyspark.sql import DataFrame

from ledgerloom.operators import drop_trailer_rows
from ledgerloom.operators.joins import is_broadcastable
from tests.support import settings


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by all exchanges in the plan. The DataFrame must already have run."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def test_shuffles_only_trailer_candidates_when_broadcast_is_disabled(spark):
    df = spark.range(20_000).selectExpr(
        "string(id % 100) AS source_file", "id DIV 100 AS row_ord"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        body_df = drop_trailer_rows(df, 3)
        assert sorted(body_df.collect()) == sorted(df.filter("row_ord < 197").collect())
        assert 600 <= count_shuffled_rows(body_df) < 700


def test_exploded_dataframe_is_not_broadcastable(spark):
    assert is_broadcastable(spark.range(3))
    assert not is_broadcastable(spark.range(3).selectExpr("explode(sequence(1, id))"))
