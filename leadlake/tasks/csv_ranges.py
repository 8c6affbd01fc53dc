"""Find CSV row boundaries by scanning byte ranges independently."""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Parser states: a quote here would open or continue a quoted field, be a literal, or close one.
OPENS, IS_TEXT, CLOSES = range(3)
# Byte prefixes that take the parser from the start of a file into each state.
_STATE_PREFIXES = (b",", b"x", b',"x')

RANGE_SCAN_SCHEMA = (
    "array<struct<state: bigint, rows: bigint, first_end: bigint, last_end: bigint>>"
)
SPLIT_SCHEMA = "start bigint, end bigint, rows_before bigint, lent_bytes bigint"
FILE_STATS_SCHEMA = (
    "header_row binary, row_count bigint, byte_count bigint, sha256 string"
)


def read_ranges(address: str, *byte_ranges: tuple[int, int]) -> list[bytes]:
    fs, path = FileSystem.from_uri(address)
    with fs.open_input_file(path) as file:
        return [file.read_at(end - start, start) for start, end in byte_ranges]


def find_row_ends(data: bytes, state: int) -> tuple[np.ndarray, int]:
    """Parse ``data`` from ``state`` and return the exclusive row end offsets and the next state.

    Only runs of consecutive quotes affect quoting. Even-length runs have no effect. An odd-length
    run toggles quoting at the start of a field, and anywhere else leaves the parser unquoted.
    """
    prefix = _STATE_PREFIXES[state]
    # Append a sentinel quote to determine the final parser state.
    text = np.frombuffer(prefix + data + b'"', np.uint8)
    edges = np.flatnonzero(np.diff(text == ord('"'), prepend=False, append=False))
    run_starts = edges[::2]
    is_odd = (edges[1::2] - edges[::2]) % 2 == 1
    starts_field = np.isin(text[run_starts - 1], list(b",\n"))
    toggles = np.cumsum(is_odd & starts_field)
    toggles_since_reset = toggles - np.maximum.accumulate(
        toggles * (is_odd & ~starts_field)
    )
    in_quotes = np.append(False, toggles_since_reset % 2 == 1)

    line_ends = np.flatnonzero(text == ord("\n"))
    row_ends = (
        line_ends[~in_quotes[np.searchsorted(run_starts, line_ends)]] + 1 - len(prefix)
    )
    if not (starts_field[-1] or in_quotes[-2]):
        return row_ends, IS_TEXT
    return row_ends, OPENS if in_quotes[-1] else CLOSES


def scan_range(address: str, start: int, end: int) -> list[dict[str, int]]:
    """Return a range's final state, row count and first and last row end for each initial state."""
    bom, data = read_ranges(address, (0, 3 * (start < 3)), (start, end))
    if bom == codecs.BOM_UTF8:
        data, start = data[3 - start :], 3

    def scan_from_state(state: int) -> dict[str, int]:
        row_ends, next_state = find_row_ends(data, state)
        first, last = (start + row_ends[[0, -1]]).tolist() if len(row_ends) else (0, 0)
        return {
            "state": next_state,
            "rows": len(row_ends),
            "first_end": first,
            "last_end": last,
        }

    return [scan_from_state(state) for state in (OPENS, IS_TEXT, CLOSES)]


def compute_file_stats(address: str, block_bytes: int) -> tuple[bytes, int, int, str]:
    """Return a file's header row, physical line count (excluding the first), size and SHA-256.

    Hashing cannot be parallelized, so a single task streams the file block by block.
    """
    fs, path = FileSystem.from_uri(address)
    digest = hashlib.sha256()
    header = bytearray()
    state = OPENS
    n_bytes = 0
    n_newlines = 0
    ends_with_newline = False
    with fs.open_input_stream(path, compression=None) as stream:
        while data := stream.read(block_bytes if n_bytes else len(codecs.BOM_UTF8)):
            if not n_bytes and data == codecs.BOM_UTF8:
                header += data
            elif state is not None:
                row_ends, next_state = find_row_ends(data, state)
                header += data[: row_ends[0]] if len(row_ends) else data
                state = None if len(row_ends) else next_state
            digest.update(data)
            n_bytes, n_newlines = n_bytes + len(data), n_newlines + data.count(b"\n")
            ends_with_newline = data.endswith(b"\n")
    return bytes(header), n_newlines - ends_with_newline, n_bytes, digest.hexdigest()


def chain_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate parser state through each file's range scans and yield row-aligned splits."""
    for batch in batches:
        row_indices, splits = [], []
        for index, row in enumerate(batch.drop_columns("file").to_pylist()):
            if row["start"] == 0:
                state, start, n_rows, header_end = OPENS, 0, 0, 0
            scan = row["survey"][state]
            end = row["size"] if row["end"] == row["size"] else scan["last_end"]
            if end > start:
                row_indices.append(index)
                splits.append((start, end, max(n_rows - 1, 0), header_end))
                start, n_rows = end, n_rows + scan["rows"]
            state = scan["state"]
            header_end = header_end or scan["first_end"]
        if splits:
            columns = [
                batch["file"].take(row_indices),
                *map(pa.array, zip(*splits, strict=True)),
            ]
            yield pa.record_batch(
                columns, ["file", "start", "end", "rows_before", "lent_bytes"]
            )
