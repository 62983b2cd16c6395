"""Executor-side helpers for writing files with exact names, which Spark's built-in writers don't support.

This module is pickled by value and shipped to the executors, so it imports nothing from this package.
"""

from __future__ import annotations

import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_file_atomic(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Atomically write a file to ``folder``, a fully qualified URI, and return its size in bytes.

    The data goes to a temporary file that is renamed once complete, so a failed or retried task leaves no partial
    output. The folder must already exist, so a non-shared path fails instead of scattering files across executors.
    """
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"Not a file name: {name!r}")
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, f"{path}/{name}")
    return size


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in ``folder``, a fully qualified URI, for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def copy_listed_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Stream each ``file_name`` from ``source`` to ``target``, and yield its name and size."""
    filesystem, path = _resolve_filesystem(source)
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with filesystem.open_input_stream(f"{path}/{name}", compression=None) as stream:
            size = write_file_atomic(
                target, name, iter(partial(stream.read, 1 << 20), b"")
            )
        yield pa.record_batch({"file_name": [name], "size_bytes": [size]})


def write_held_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``file_bytes`` to its ``file_name``, and yield the file names and sizes."""
    for batch in filter(len, batches):
        files = zip(batch["file_name"].to_pylist(), batch["file_bytes"])
        sizes = [
            write_file_atomic(folder, name, [content.as_py()])
            for name, content in files
        ]
        yield pa.record_batch({"file_name": batch["file_name"], "size_bytes": sizes})


def concat_texts_by_run(
    keys: list[pa.Array], texts: pa.Array
) -> tuple[np.ndarray, list[bytes]]:
    """Return the start index and concatenated text of each run of consecutive rows with equal, non-null ``keys``."""
    key_changes = [
        pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False) for key in keys
    ]
    offsets = np.r_[0, np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(texts)]
    runs = pa.ListArray.from_arrays(offsets, texts.cast(pa.binary()))
    return offsets[:-1], pc.binary_join(runs, b"").to_pylist()


def write_text_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted ``file_name`` and ``text`` rows to files, and yield each file's name and size."""
    runs = (
        (batch["file_name"][start].as_py(), text)
        for batch in filter(len, batches)
        for start, text in zip(
            *concat_texts_by_run([batch["file_name"]], batch["text"])
        )
    )
    for name, file_runs in groupby(runs, key=lambda run: run[0]):
        size = write_file_atomic(folder, name, (text for _, text in file_runs))
        yield pa.record_batch({"file_name": [name], "size_bytes": [size]})


class CompressedBlock(NamedTuple):
    """Metadata for one block of a zip member. Blocks are compressed independently so they can be concatenated."""

    packed_size: int
    size: int
    checksum: int


class Member(NamedTuple):
    """A zip member: block metadata, known up front, and the compressed bytes, which may be streamed lazily."""

    blocks: Sequence[CompressedBlock]
    packed: Iterable[bytes]

    @classmethod
    def of(cls, *chunks: bytes) -> Member:
        """Build a member by compressing each chunk into a block."""
        return cls(*zip(*map(pack_block, chunks)))


def pack_block(data: bytes) -> tuple[CompressedBlock, bytes]:
    """Compress ``data`` at the fastest level, flushing to a byte boundary without ending the DEFLATE stream."""
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)
    return CompressedBlock(len(compressed), len(data), zlib.crc32(data)), compressed


def _combine_crc32(blocks: Sequence[CompressedBlock]) -> int:
    """Combine per-block checksums. CRC-32 is linear, so zeros can be used in place of each block's actual bytes."""
    checksum = 0
    for block in blocks:
        checksum = (
            zlib.crc32(bytes(block.size), checksum ^ 0xFFFFFFFF)
            ^ 0xFFFFFFFF
            ^ block.checksum
        )
    return checksum


class _OffsetBuffer:
    """In-memory buffer for the tail of a file whose first ``start`` bytes have already been written."""

    def __init__(self, start: int):
        self.start, self.data = start, b""

    def tell(self) -> int:
        return self.start + len(self.data)

    def write(self, data: bytes) -> None:
        self.data += data

    def flush(self) -> None:
        pass


def stream_zip_archive(members: Mapping[str, Member]) -> Iterator[bytes]:
    """Stream a zip archive of pre-compressed members, holding only one block in memory at a time."""
    end_of_stream = zlib.compress(b"", wbits=-zlib.MAX_WBITS)
    entries, offset = [], 0
    for name, (blocks, compressed) in members.items():
        entry = zipfile.ZipInfo(name)
        entry.compress_type, entry.CRC, entry.header_offset = (
            zipfile.ZIP_DEFLATED,
            _combine_crc32(blocks),
            offset,
        )
        entry.file_size = sum(block.size for block in blocks)
        entry.compress_size = sum(block.packed_size for block in blocks) + len(
            end_of_stream
        )
        header = entry.FileHeader()
        yield header
        yield from compressed
        yield end_of_stream
        entries.append(entry)
        offset += len(header) + entry.compress_size
    central_directory = _OffsetBuffer(offset)
    with zipfile.ZipFile(central_directory, "w") as archive:
        archive.filelist += entries
    yield central_directory.data
