"""Atomic, versioned writes on plain files.

Spark's overwrite mode deletes the old data before writing the new. Here each write goes to a new
version directory, ``edition=N``, and becomes visible only once its commit marker is in ``_committed``.
Readers never see a partial write, a crash leaves the previous version current, and nothing is ever
deleted. Only one writer per path is supported at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from ledgerloom import storage


class CommittedVersion(NamedTuple):
    """The directory and commit label of a completed write."""

    folder: str
    label: str


def next_sequence_number(names: Iterable[str], prefix: str) -> int:
    """Return one more than the highest number following ``prefix`` in ``names``, or 1 if none match."""
    return (
        max(
            (
                int(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            ),
            default=0,
        )
        + 1
    )


@contextmanager
def new_edition(spark: SparkSession, path: str, label: str = "full") -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an error."""
    version = next_sequence_number(storage.list_names(spark, path), "edition=")
    version_dir = f"{path}/edition={version}"
    yield version_dir
    storage.create_folder(spark, version_dir)
    storage.create_marker(spark, f"{path}/_committed/{version:010d}.{label}")


def committed_editions(spark: SparkSession, path: str) -> list[CommittedVersion]:
    """Return the committed versions, oldest first."""
    markers = (
        name.partition(".") for name in storage.list_names(spark, f"{path}/_committed")
    )
    return [
        CommittedVersion(f"{path}/edition={int(version)}", label)
        for version, _, label in markers
    ]
