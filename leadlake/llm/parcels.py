"""Shuffle large numbers of small integer records as compressed blocks.

A Spark row takes about 50 bytes, ten times the size of such a record. To amortize that overhead,
each task sorts its records by key (the first field) and emits one row per address (the high bits of
the key). The payload holds the delta-encoded keys and the other fields as compressed byte planes.

A task writing to millions of addresses would still emit one row per record. Above a few thousand
addresses, the shuffle therefore runs in multiple hops, each partitioning on a longer key prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SCHEMA = "address bigint, payload binary"
BITS_PER_HOP = 12


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffle plan for keys below ``n_keys``. The final address is ``key >> low_bits``."""

    n_keys: int
    low_bits: int
    bits_per_hop: int = BITS_PER_HOP

    @property
    def shifts(self) -> list[int]:
        """The right shift that maps a key to its address at each hop."""
        first_shift = (self.n_keys - 1).bit_length() - self.bits_per_hop
        return [*range(first_shift, self.low_bits, -self.bits_per_hop), self.low_bits]

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Encode ``records`` (one row per field) as blocks for the first hop. Runs in a task."""
        return _encode_batch(records, self.shifts[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run the remaining hops so that blocks can be grouped by their final ``address``."""
        for shift in self.shifts[1:]:
            shuffled = blocks.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            blocks = shuffled.mapInArrow(partial(_repack_batches, shift=shift), SCHEMA)
        return blocks


def decode_records(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode one or more blocks into an array of records with one row per field."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = blocks["payload"].to_pylist()
    return np.hstack(
        [_unpack(decompressor.decompress(payload)) for payload in payloads]
    )


def _repack_batches(
    batches: Iterable[pa.RecordBatch], shift: int
) -> Iterator[pa.RecordBatch]:
    return (
        _encode_batch(decode_records(batch), shift)
        for batch in batches
        if batch.num_rows
    )


def _encode_batch(records: np.ndarray, shift: int) -> pa.RecordBatch:
    records = records.take(np.argsort(records[0], kind="stable"), axis=1)
    addresses = records[0] >> shift
    starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(_pack(records[:, start:end]))
        for start, end in pairwise([*starts, len(addresses)])
    ]
    columns = {"address": addresses[starts], "payload": pa.array(payloads, pa.binary())}
    return pa.record_batch(columns)


def _pack(records: np.ndarray) -> bytes:
    """Serialize the field count, per-field byte widths and minimums, then residual byte planes."""
    minimums = records.min(axis=1)
    residuals = np.ascontiguousarray(records - minimums[:, None], "<i8")
    residuals[0, 1:] = np.diff(residuals[0])
    # Keep at least one byte plane for the keys so the decoder can infer the record count.
    widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in residuals.max(axis=1)
    ]
    widths[0] = max(widths[0], 1)
    planes = residuals.view(np.uint8).reshape(len(residuals), -1, 8).transpose(0, 2, 1)
    body = (
        field[:width].tobytes() for field, width in zip(planes, widths, strict=True)
    )
    return b"".join(
        [bytes([len(widths), *widths]), minimums.astype("<i8").tobytes(), *body]
    )


def _unpack(packed: bytes) -> np.ndarray:
    n_fields = packed[0]
    widths = list(packed[1 : 1 + n_fields])
    minimums = np.frombuffer(packed, "<i8", n_fields, 1 + n_fields)
    planes = np.frombuffer(packed, np.uint8, offset=1 + 9 * n_fields).reshape(
        sum(widths), -1
    )
    buffer = np.zeros((n_fields, planes.shape[1], 8), np.uint8)
    for field, field_planes in zip(
        buffer, np.split(planes, np.cumsum(widths)[:-1]), strict=True
    ):
        for byte_idx, plane in enumerate(field_planes):
            field[:, byte_idx] = plane
    residuals = buffer.view("<i8")[:, :, 0]
    residuals[0] = np.cumsum(residuals[0])
    return residuals + minimums[:, None]
