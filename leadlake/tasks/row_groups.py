"""Look up keys in key-sorted Parquet files, pruning row groups by their min/max statistics."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import Accumulator

GROUPS_PER_READ = 32


def read_matches(
    requests: Iterable[pa.RecordBatch], address: str, rows_read: Accumulator
) -> Iterator[pa.RecordBatch]:
    """For each request, yield the rows in its ``folder`` whose first column equals its ``key``."""
    fs, root = FileSystem.from_uri(address)
    for batch in requests:
        for folder in batch["folder"].unique().to_pylist():
            keys = batch["key"].filter(pc.equal(batch["folder"], folder))
            for file in fs.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True)
            ):
                if file.extension == "parquet":
                    with pq.ParquetFile(file.path, filesystem=fs) as parquet_file:
                        yield from _matches(parquet_file, keys, rows_read)


def _matches(
    file: pq.ParquetFile, keys: pa.Array, rows_read: Accumulator
) -> Iterator[pa.RecordBatch]:
    sorted_keys = sorted(keys.cast(pa.binary()).to_pylist())
    footer = file.metadata

    def may_match(group: int) -> bool:
        stats = footer.row_group(group).column(0).statistics
        if stats is None or not stats.has_min_max:
            return True
        return bisect_left(sorted_keys, stats.min_raw) < bisect_right(
            sorted_keys, stats.max_raw
        )

    groups = list(filter(may_match, range(footer.num_row_groups)))
    for start in range(0, len(groups), GROUPS_PER_READ):
        rows = file.read_row_groups(
            groups[start : start + GROUPS_PER_READ], use_threads=False
        )
        rows_read.add(rows.num_rows)
        yield from rows.filter(pc.is_in(rows[0], keys)).to_batches()
