"""A keyed, merge-on-read table that supports batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.sinks.editions import committed_editions, new_edition
from ledgerloom.sinks.tables import append_once, read_appended
from ledgerloom.storage import exists, materialize, read_parquet

_COMPACTED = "compacted"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, where upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows of ``schema`` to one per key, and must give the same result regardless of
    how they are batched. Each batch is committed separately and merged with the others on read;
    every ``compact_after`` batches, they are compacted into a single merged snapshot.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def _in_force(self) -> list[str]:
        versions = committed_editions(self.spark, self.path)
        base_index = max(
            (
                index
                for index, version in enumerate(versions)
                if version.label == _COMPACTED
            ),
            default=0,
        )
        return [version.folder for version in versions[base_index:]]

    def _commit(self, df: DataFrame, label: str) -> DataFrame:
        with new_edition(self.spark, self.path, label) as version_path:
            df.write.parquet(version_path)
        return read_parquet(self.spark, self.schema, [version_path])

    def merged_batches(self) -> set[str]:
        """Return the names of the batches committed to the table."""
        return {
            version.label for version in committed_editions(self.spark, self.path)
        } - {_COMPACTED}

    def upsert(
        self, batch_df: DataFrame, batch_name: str, one_per_key: bool = False
    ) -> DataFrame:
        """Atomically upsert a batch and return it as stored.

        Set ``one_per_key`` to skip the merge step when the batch is already deduplicated by key.
        """
        stored_df = self._commit(
            batch_df if one_per_key else self.merge(batch_df), batch_name
        )
        if len(self._in_force()) > self.compact_after:
            self._commit(self.read(), _COMPACTED)
        return stored_df

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_paths = self._in_force()
        df = read_parquet(self.spark, self.schema, active_paths)
        return (self.merge(df) if len(active_paths) > 1 else df).select(
            *self.schema.names
        )

    def pending(
        self, inputs_df: DataFrame, id_columns: Sequence[str], batch_column: str
    ) -> tuple[DataFrame, list]:
        """Return the unprocessed inputs and their sorted distinct ``batch_column`` values, which should be few.

        Inputs are identified by ``id_columns``, so the content of processed inputs is never parsed again.
        """
        keys = [*id_columns, batch_column]
        new_keys_df = inputs_df.select(keys).distinct()
        if exists(self.spark, self._inputs_path):
            processed_df = read_appended(
                self.spark, self._inputs_path, new_keys_df.schema
            )
            new_keys_df = materialize(
                new_keys_df.join(processed_df, keys, "left_anti"), "new-inputs"
            )
            inputs_df = inputs_df.join(new_keys_df, keys, "left_semi")
        batch_ids = sorted(
            batch_id
            for (batch_id,) in new_keys_df.select(batch_column).distinct().collect()
        )
        return inputs_df.filter(col(batch_column).isin(batch_ids)), batch_ids

    def upsert_batches(
        self,
        df: DataFrame,
        batch_column: str,
        batch_ids: Sequence,
        inputs_df: DataFrame,
    ) -> None:
        """Upsert the materialized ``df`` batch by batch, then record the keys in ``inputs_df`` as processed.

        A failure between the two steps leaves the inputs pending, so ``merge`` must be idempotent.
        """
        for batch_id in batch_ids:
            self.upsert(
                df.filter(col(batch_column) == batch_id).select(*self.schema.names),
                str(batch_id),
            )
        if batch_ids:
            append_once(inputs_df.distinct(), self._inputs_path, inputs_df.columns)

    @property
    def _inputs_path(self) -> str:
        return f"{self.path}/inputs"
