"""Key index stored alongside a table so that appends can deduplicate without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlake.session import StagedDataset, stage
from leadlake.sources.lookup import LookupTable
from leadlake.sources.partitioned import PartitionedTable
from leadlake.summaries.base import Summary


class KeyIndex(Summary):
    """Identifies new keys in a batch at a cost that scales with batch size, not table size."""

    def __init__(self, table: PartitionedTable):
        keys = LookupTable(table.spark, f"{table.path}/_keys", f"{table.key} string")
        super().__init__(table, keys)

    def unknown(self, batch: StagedDataset) -> DataFrame:
        """Return the rows of ``batch`` whose key is not in the table. Expects one row per key."""
        if not self.source.exists():
            return batch.rows
        self.refresh()
        return self._unlisted(batch)

    def _unlisted(self, batch: StagedDataset) -> DataFrame:
        existing_keys = batch.for_join(self.stored.find(batch.rows))
        return batch.rows.join(existing_keys, self.source.key, "left_anti")

    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        self.stored.replace(source.read(), covers=covers)

    def _fold(self, added: DataFrame, source: PartitionedTable, covers: int) -> None:
        self.stored.append(added, covers=covers)

    def _revise(
        self, changed: DataFrame, source: PartitionedTable, covers: int
    ) -> None:
        new_keys = self._unlisted(stage(changed.select(source.key)))
        self._fold(stage(new_keys).rows, source, covers)
