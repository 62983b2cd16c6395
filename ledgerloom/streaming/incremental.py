"""Run streaming queries over all available data, with exactly-once results across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators import latest_per_key
from ledgerloom.sinks import UpsertTable

# State is never evicted and would outgrow the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on start, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    with _QUERY_START_LOCK, _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def ingest_incremental(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df`` not yet committed to ``checkpoint_dir``.

    The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """
    _run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        checkpoint_dir,
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    on_change: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert the updated rows of the streaming ``aggregate_df`` into a table in ``folder``, and return the table.

    Each micro-batch emits full rows rather than deltas, so replaying one after a crash is idempotent.
    ``on_change`` receives each batch's updated rows and must also be idempotent.
    """
    spark = aggregate_df.sparkSession
    schema = aggregate_df.withColumn("_batch", lit(0).cast("bigint")).schema
    table = UpsertTable(
        spark,
        f"{folder}/table",
        schema,
        partial(latest_per_key, keys=keys, order=["_batch"]),
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        stored_df = table.upsert(
            changes_df.withColumn("_batch", lit(batch_id).cast("bigint")),
            str(batch_id),
            one_per_key=True,
        )
        if on_change:
            on_change(stored_df.drop("_batch"))

    _run_available_now(
        spark,
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{folder}/progress",
    )
    return table.read().drop("_batch")
