"""Write, list and rename shard files on executors to avoid collecting file names to the driver."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, count, groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Row

ARCHIVED_SUFFIX = ".retired"
NUMBER_DIGITS = 18
# Uploads to these object stores are already atomic, and a rename would cost an extra copy.
OBJECT_STORES = ("s3", "gcs", "abfs")


def shard_name(extract: str, step: int, partition_id: int, shard_number: int) -> str:
    """Return a file name that is unique across tasks and sorts lexicographically in row order."""
    return f"{extract}_part_{step:05d}{partition_id:07d}{shard_number:06d}.csv"


def write_shards(
    batches: Iterable[pa.RecordBatch],
    address: str,
    extract: str,
    step: int,
    header: bytes,
    shard_size: int | None,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's lines to their final shard paths and yield metadata for each file.

    File names are deterministic, so a task retry overwrites the output of a failed attempt.
    """
    store, root = FileSystem.from_uri(address)
    partition_id = TaskContext.get().partitionId()
    names = (
        shard_name(extract, step, partition_id, shard_number)
        for shard_number in count(1)
    )
    for _, chunks in groupby(_iter_shard_chunks(batches, shard_size), itemgetter(0)):
        name, digest, n_bytes, n_lines = next(names), hashlib.sha256(), 0, 0
        with _open_atomic_output(store, root, name) as stream:
            for data in chain([header], map(itemgetter(1), chunks)):
                stream.write(data)
                digest.update(data)
                n_bytes, n_lines = n_bytes + len(data), n_lines + data.count(b"\n")
        metadata = {"file_name": name, "row_count": n_lines - 1, "byte_count": n_bytes}
        yield pa.RecordBatch.from_pylist([metadata | {"sha256": digest.hexdigest()}])

    # Archive leftover shards, since a failed attempt may have received more rows than this one.
    for name in takewhile(
        lambda name: store.get_file_info(f"{root}/{name}").is_file, names
    ):
        store.move(f"{root}/{name}", f"{root}/{name}{ARCHIVED_SUFFIX}")


def write_parts(rows: Iterable[Row], address: str) -> None:
    """Write (file name, bytes) rows to files, concatenating consecutive rows with the same name."""
    store, root = FileSystem.from_uri(address)
    for name, chunks in groupby(rows, itemgetter(0)):
        if "/" in name:
            raise ValueError(f"{name!r} is a path, not a file name")
        with _open_atomic_output(store, root, name) as stream:
            for _, content in chunks:
                stream.write(content)


def _iter_shard_chunks(
    batches: Iterable[pa.RecordBatch], shard_size: int | None
) -> Iterator[tuple[int, bytes]]:
    n_rows = 0
    for batch in batches:
        lines = batch["line"]
        while len(lines):
            shard_index, rows_in_shard = (
                divmod(n_rows, shard_size) if shard_size else (0, 0)
            )
            chunk = lines[: (shard_size or len(lines)) - rows_in_shard]
            yield shard_index, b"".join(chunk.to_pylist())
            lines = lines[len(chunk) :]
            n_rows = n_rows + len(chunk)


@contextmanager
def _open_atomic_output(
    store: FileSystem, root: str, name: str
) -> Iterator[pa.NativeFile]:
    staging_name = (
        name if store.type_name in OBJECT_STORES else f".draft-{uuid.uuid4().hex}"
    )
    with store.open_output_stream(f"{root}/{staging_name}", compression=None) as stream:
        yield stream
    if staging_name != name:
        store.move(f"{root}/{staging_name}", f"{root}/{name}")


def list_names(
    _batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(address)
    names = [
        file.base_name
        for file in store.get_file_info(FileSelector(root))
        if file.is_file
    ]
    yield pa.record_batch({"name": pa.array(names, pa.string())})


def retire_each(rows: Iterable[Row], address: str, shelf: str) -> None:
    store, root = FileSystem.from_uri(address)
    for (name,) in rows:
        # A previous task attempt may have already moved some of these files.
        if store.get_file_info(f"{root}/{name}").is_file:
            store.move(f"{root}/{name}", f"{root}/{shelf}{name}{ARCHIVED_SUFFIX}")
