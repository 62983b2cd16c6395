"""Queue messages in an outbox table for a mailer to consume. This module never sends email itself."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    expr,
    format_string,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)

from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sinks.tables import append_once, read_appended

SUPPORT = DEFAULT_SETTINGS.support_addr

OUTBOX_SCHEMA = """
    message_id string, to_addr string, subject string, body string, cc_addr string, bcc_addr string,
    attachments array<string>, content_type string, part_no int, part_count int, job string, run string
"""


@dataclass(frozen=True)
class Message:
    """A message template. Each field is a string literal or a column expression evaluated per row."""

    to_addr: Column | str
    subject: Column | str
    body: Column | str
    cc_addr: Column | str | None = None
    bcc_addr: Column | str | None = None
    attachments: Column | None = None
    content_type: str = "text/plain"

    def columns(self) -> dict[str, Column]:
        """Return each field as a column expression cast to its type in the outbox schema."""
        field_exprs = {
            name: lit(getattr(self, name)).cast("string") for name in MESSAGE_FIELDS
        }
        attachments = array() if self.attachments is None else self.attachments
        return {**field_exprs, "attachments": attachments.cast("array<string>")}


MESSAGE_FIELDS = tuple(field.name for field in fields(Message))


def delivery_failure(
    name_column: str, reason: Column, support_addr: str = SUPPORT
) -> Message:
    """Build a message notifying support that delivery failed for the recipient or view in ``name_column``."""
    return Message(
        support_addr,
        format_string("Action Required:%s- Delivery Failed", name_column),
        reason,
    )


def build_outbox(
    status_df: DataFrame,
    message: Message,
    is_ready: Column | None = None,
    fallback: Message | None = None,
) -> DataFrame:
    """Add message columns to every row, using ``message`` where ``is_ready`` is true and ``fallback`` elsewhere."""
    exprs = message.columns()
    if is_ready is not None:
        exprs = {
            name: when(is_ready, exprs[name]).otherwise(default)
            for name, default in fallback.columns().items()
        }
    return status_df.withColumns(exprs)


def queue_messages(
    messages: DataFrame, outbox_path: str, job: str, run: str, *dedup_keys: Column | str
) -> None:
    """Append a run's messages to the outbox, skipping any that the run has already queued.

    ``dedup_keys`` identify a message, usually by the entity it concerns and its outcome. A long body may be
    split across rows that share a ``message_id``, with ``part_no`` running from 1 to ``part_count``.
    """
    message_id = sha2(to_json(struct(lit(job), lit(run), *dedup_keys)), 256).alias(
        "message_id"
    )
    part_cols = (
        name if name in messages.columns else lit(1).alias(name)
        for name in ("part_no", "part_count")
    )
    outbox_df = messages.select(message_id, *MESSAGE_FIELDS, *part_cols)
    append_once(
        outbox_df, f"{outbox_path}/job={job}/run={run}", ["message_id", "part_no"]
    )


def read_outbox_parts(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Read one row per message part for all jobs and runs, so a mailer can stream bodies of any size."""
    return read_appended(spark, outbox_path, OUTBOX_SCHEMA).fillna(
        {"part_no": 1, "part_count": 1}
    )


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Read the messages of all jobs and runs, reassembling multipart bodies. Incomplete messages are excluded."""
    parts_df = read_outbox_parts(spark, outbox_path)
    cols = parts_df.drop("part_no", "part_count").columns
    metadata_cols = [name for name in cols if name not in ("message_id", "body")]
    multipart_df = (
        parts_df.filter("part_count > 1")
        .groupBy("message_id", "part_count")
        .agg(
            expr("listagg(body) WITHIN GROUP (ORDER BY part_no) AS body"),
            count("*").alias("parts"),
            *(min_by(name, "part_no").alias(name) for name in metadata_cols),
        )
    )
    return (
        parts_df.filter("part_count = 1")
        .select(cols)
        .union(multipart_df.filter("parts = part_count").select(cols))
    )
