"""Locate and read row ranges in Parquet files that are sorted by their first column."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

# Requests arrive in file order, so a task only needs to cache its most recent reads.
READ_CACHE_SIZE = 16
# This byte never occurs in UTF-8. Appended to a prefix, it sorts after all keys with that prefix.
MAX_KEY_SENTINEL = b"\xff"
# Maximum number of row ranges whose values are held in memory at once.
SPANS_PER_BATCH = 1_000

SPAN_SCHEMA = pa.schema({"file": "string", "start": "int64", "stop": "int64"})


class _SortedFiles:
    """Caching reader for Parquet files under a URI, each with sorted keys and value columns."""

    def __init__(self, address: str):
        self.store, self.root = FileSystem.from_uri(address)
        self.opened = lru_cache(READ_CACHE_SIZE)(self._opened)
        self.column = lru_cache(READ_CACHE_SIZE)(self._column)
        self.groups = cache(self._groups)

    def names(self, folder: str) -> list[str]:
        """List a folder's Parquet files in part number order, which is also key order."""
        files = self.store.get_file_info(FileSelector(f"{self.root}/{folder}"))
        names = [
            f"{folder}/{file.base_name}"
            for file in files
            if file.extension == "parquet"
        ]
        return sorted(names, key=lambda name: (len(name), name))

    def last_key(self, name: str) -> bytes:
        max_keys, _ = self.groups(name)
        return max_keys[-1] if max_keys else b""

    def rows_before(self, name: str, key: bytes) -> int:
        max_keys, offsets = self.groups(name)
        group = bisect_left(max_keys, key)
        position = (
            bisect_left(self.column(name, group, 0), key)
            if group < len(max_keys)
            else 0
        )
        return offsets[group] + position

    def values(self, name: str, start: int, stop: int, column: int) -> np.ndarray:
        _, offsets = self.groups(name)
        chunks = [
            self.column(name, group, column)[
                max(start - offsets[group], 0) : stop - offsets[group]
            ]
            for group in range(
                bisect_right(offsets, start) - 1, bisect_left(offsets, stop)
            )
        ]
        return np.concatenate(chunks)

    def _opened(self, name: str) -> pq.ParquetFile:
        return pq.ParquetFile(f"{self.root}/{name}", filesystem=self.store)

    def _groups(self, name: str) -> tuple[list[bytes], list[int]]:
        """Return the maximum key of each row group and the row offsets of the group boundaries."""
        footer = self.opened(name).metadata
        groups = [footer.row_group(group) for group in range(footer.num_row_groups)]
        groups = [group for group in groups if group.num_rows]
        max_keys = [group.column(0).statistics.max_raw for group in groups]
        return max_keys, [0, *accumulate(group.num_rows for group in groups)]

    def _column(self, name: str, group: int, column: int) -> np.ndarray:
        file = self.opened(name)
        values = file.read_row_group(
            group, [file.schema.column(column).name], use_threads=False
        )[0]
        return (values if column else values.cast(pa.binary())).to_numpy()


def locate(
    requests: Iterable[pa.RecordBatch], address: str, folders: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each request with the ``[start, stop)`` row ranges whose keys match its ``prefix``."""
    reader = _SortedFiles(address)
    listings = [reader.names(folder) for folder in folders]
    for batch in requests:
        rows, spans = batch.to_pylist(), []
        for names in listings:
            for row in rows:
                bounds = (
                    row["prefix"].encode(),
                    row["prefix"].encode() + MAX_KEY_SENTINEL,
                )
                first, last = (
                    bisect_left(names, key, key=reader.last_key) for key in bounds
                )
                for name in names[first : last + 1]:
                    start, stop = (reader.rows_before(name, key) for key in bounds)
                    if start < stop:
                        spans.append(row | {"file": name, "start": start, "stop": stop})
        yield pa.RecordBatch.from_pylist(
            spans, pa.schema([*batch.schema, *SPAN_SCHEMA])
        )


def read_values(
    spans: Iterable[pa.RecordBatch], address: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read each range, replacing ``file``, ``start`` and ``stop`` with a list per value column."""
    reader = _SortedFiles(address)
    for batch in spans:
        for offset in range(0, batch.num_rows, SPANS_PER_BATCH):
            chunk = batch.slice(offset, SPANS_PER_BATCH)
            ranges = list(
                zip(
                    *(chunk[name].to_pylist() for name in SPAN_SCHEMA.names),
                    strict=True,
                )
            )
            for column, name in enumerate(names, 1):
                values = [reader.values(*row_range, column) for row_range in ranges]
                chunk = chunk.append_column(name, pa.array(values))
            yield chunk.drop_columns(SPAN_SCHEMA.names)
