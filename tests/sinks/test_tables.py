from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from ledgerloom import sinks
from tests.support import assert_rows_equal, make_df


def with_injected_failure(df):
    return df.filter(
        expr("assert_true(rand() > 2, 'lost an executor for good') IS NULL")
    )


def test_failed_replace_preserves_previous_table(spark, out_dir):
    assert sinks.read_table(spark, out_dir) is None
    original_df = sinks.replace_table(spark.range(3), out_dir)
    with pytest.raises(Exception, match="lost an executor"):
        sinks.replace_table(with_injected_failure(original_df), out_dir)
    assert sinks.read_table(spark, out_dir).count() == 3
    sinks.replace_table(original_df.filter("id > 0"), out_dir)
    assert sinks.read_table(spark, out_dir).count() == 2


def test_replace_period_overwrites_only_target_periods_even_when_empty(spark, out_dir):
    df = make_df(spark, [("01", 1), ("02", 2), ("03", 3)], "period string, n int")
    assert sinks.read_periods(spark, out_dir, df.schema).count() == 0
    sinks.replace_period(df, out_dir, "period", "01", "02", "03")
    sinks.replace_period(
        df.filter("n = 1").withColumn("n", lit(10)), out_dir, "period", "01", "02"
    )
    assert_rows_equal(
        sinks.read_periods(spark, out_dir, df.schema), [("01", 10), ("03", 3)]
    )
    with pytest.raises(ValueError, match="A period may only hold"):
        sinks.replace_period(df, out_dir, "period", "../01")


def test_rerun_overwrites_only_its_own_history(spark, out_dir):
    early_ts = datetime(2024, 1, 3, 6)
    late_ts = datetime(2024, 2, 3, 6)
    for run_ts, values in ((early_ts, [1, 1]), (late_ts, [2]), (late_ts, [3])):
        report_df = make_df(
            spark, [(run_ts, n) for n in values], "run_ts timestamp_ntz, n int"
        )
        history_df = sinks.append_history(report_df, out_dir, run_ts)
    assert_rows_equal(history_df, [(early_ts, 1), (early_ts, 1), (late_ts, 3)])


def test_append_once_skips_existing_keys(spark, out_dir):
    assert sinks.read_appended(spark, out_dir, "id long").count() == 0
    for end in (0, 2, 2, 3):
        sinks.append_once(spark.range(end), out_dir, ["id"])
    assert_rows_equal(
        sinks.read_appended(spark, out_dir, "id long"), [(0,), (1,), (2,)]
    )


def test_append_does_not_commit_orphaned_files_from_crashed_append(spark, out_dir):
    # Spark stages a completed task's output here until the job commits.
    spark.range(2).write.parquet(
        f"{out_dir}/append=1/_temporary/0/task_0_0000_m_000000"
    )
    sinks.append_once(spark.range(2), out_dir, ["id"])
    assert_rows_equal(sinks.read_appended(spark, out_dir, "id long"), [(0,), (1,)])


@pytest.fixture
def totals(spark, out_dir):
    schema = make_df(spark, [], "key string, n long").schema
    return sinks.UpsertTable(
        spark,
        out_dir,
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )


def test_upserts_survive_failures_and_compaction(spark, totals):
    batch_df = make_df(spark, [("a", 1), ("a", 1), (None, 1)], "key string, n long")
    assert totals.read().count() == 0
    for batch_id in range(4):
        totals.upsert(batch_df, str(batch_id))
    with pytest.raises(Exception, match="lost an executor"):
        totals.upsert(with_injected_failure(batch_df), "broken")
    assert totals.merged_batches() == {"0", "1", "2", "3"}
    assert_rows_equal(totals.read(), [("a", 8), (None, 4)])
    assert len({path.rpartition("/")[0] for path in totals.read().inputFiles()}) == 2


def test_already_merged_batches_are_skipped(spark, totals):
    df = make_df(
        spark,
        [("a", 1, "q1"), ("a", 2, "q2"), ("a", 4, "q1")],
        "key string, n long, quarter string",
    )
    for incoming_df in (df.filter("n = 1"), df, df):
        pending_df, batches = totals.pending(incoming_df, ["n"], "quarter")
        totals.upsert_batches(
            pending_df, "quarter", batches, pending_df.select("n", "quarter")
        )
    assert_rows_equal(totals.read(), [("a", 7)])


def test_messages_are_routed_and_queued_once_per_run(spark, out_dir):
    status_df = make_df(
        spark, [("Lee", True), ("Kim", False), ("Roy", None)], "name string, ok boolean"
    )
    success_message = sinks.Message(
        col("name"), "Hours", "Attached.", attachments=array("name")
    )
    messages_df = sinks.build_outbox(
        status_df,
        success_message,
        col("ok"),
        sinks.delivery_failure("name", lit("missing")),
    )
    for run_id in ("monday", "monday", "tuesday"):
        sinks.queue_messages(messages_df, out_dir, "hours", run_id, "name")
    outbox_df = sinks.read_outbox(spark, out_dir)
    assert outbox_df.select("message_id").distinct().count() == outbox_df.count() == 6
    assert_rows_equal(
        outbox_df.filter("job = 'hours' AND run = 'monday'").select(
            "to_addr", "subject", "attachments"
        ),
        [("Lee", "Hours", ["Lee"])]
        + [
            (sinks.SUPPORT, f"Action Required:{name}- Delivery Failed", [])
            for name in ("Kim", "Roy")
        ],
    )
