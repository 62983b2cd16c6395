import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators import salted_join
from tests.support import assert_rows_equal, make_df, get_executed_plan, settings

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows have key 1 and a quarter have a null key."""
    return spark.range(4000, numPartitions=40).selectExpr(
        "id", "if(id % 2 = 0, 1, if(id % 4 = 1, NULL, id)) AS key"
    )


def names(spark):
    return make_df(
        spark,
        [(1, "one"), (1, "uno"), (3, "three"), (4, "unused"), (None, "null")],
        "key int, name string",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spreads_hot_key_across_partitions_without_aqe(spark, how):
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = salted_join(
            make_skewed_df(spark), names(spark), "key", how, rows_per_salt=50
        )
        assert_rows_equal(
            joined_df, make_skewed_df(spark).join(names(spark), "key", how)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_joins_small_table_without_shuffle(spark):
    assert "hashpartitioning" not in get_executed_plan(
        salted_join(make_skewed_df(spark), names(spark), "key")
    )


def test_rejects_join_types_that_duplicate_unmatched_right_rows(spark):
    with pytest.raises(ValueError):
        salted_join(make_skewed_df(spark), names(spark), "key", "full")
