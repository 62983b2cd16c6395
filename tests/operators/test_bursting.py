from ledgerloom import operators as ops
from tests.support import assert_rows_equal, make_df, get_executed_plan, settings


def test_every_recipient_has_rows_or_is_reported(spark):
    facts_df = make_df(spark, [("a",), ("a",), ("A",), (None,)], "name string")
    recipients_df = make_df(spark, [("a",), ("a",), ("b",)], "name string")
    assert_rows_equal(ops.burst_rows(facts_df, recipients_df, "name"), [("a",), ("a",)])
    assert_rows_equal(
        ops.recipients_without_data(recipients_df, facts_df, "name"), [("b",)]
    )
    assert_rows_equal(
        ops.flag_presence(recipients_df, facts_df, "name", "found"),
        [("a", True), ("a", True), ("b", False)],
    )


def test_duplicate_file_does_not_mask_missing_file(spark):
    required_files = [
        ("a", 2, "a.xlsx"),
        ("a", 1, "a.pdf"),
        ("b", 1, "b.pdf"),
        ("c", None, None),
    ]
    files_df = make_df(
        spark, [("a.pdf",), ("a.pdf",), ("A.xlsx",), ("b.pdf",)], "file_name string"
    )
    assert_rows_equal(
        ops.complete_bundles(
            make_df(spark, required_files, "key string, place int, file_name string"),
            files_df,
            ["key"],
            "place",
        ),
        [
            ("a", ["a.pdf", "a.xlsx"], ["a.xlsx"], False),
            ("b", ["b.pdf"], [], True),
            ("c", [], [], False),
        ],
    )


def test_flags_slug_collisions_only_between_distinct_names(spark):
    rows = [("Team 1", "Team"), ("Team 2", "Team"), ("Lee", "Lee"), ("Lee", "Lee")]
    flagged_df = ops.flag_collisions(
        make_df(spark, rows, "entry_name string, slug string")
    )
    assert_rows_equal(
        flagged_df.select("slug", "collides"),
        [("Team", True)] * 2 + [("Lee", False)] * 2,
    )


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, low_threshold_conf):
        joined_df = ops.lookup_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)


def test_lookup_join_avoids_shuffle_when_lookup_is_small_at_runtime(spark):
    df = spark.range(1_000_000).selectExpr("id % 3 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_executed_plan(ops.lookup_join(df, df.groupBy("key").count(), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
