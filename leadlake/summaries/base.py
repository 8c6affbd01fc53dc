"""Base class for keeping a derived table in sync with its source table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import StoredTable


class Summary(ABC):
    """A derived table, ``stored``, that is maintained from the ``source`` table.

    The processed source version (``covers``) is recorded in the same commit marker as the rows.
    Each change is therefore applied exactly once, regardless of the writer or of where a run fails.
    """

    def __init__(self, source: PartitionedTable, stored: StoredTable):
        self.source = source
        self.stored = stored

    def covers(self, source: PartitionedTable) -> bool:
        return self.stored.current().notes.get("covers") == source.current().number

    def refresh(self) -> None:
        """Apply rows appended or merged since the last refresh, falling back to a full rebuild."""
        source = self.source.pinned()
        if self.covers(source):
            return
        last_version = self.stored.current().notes.get("covers")
        version = source.current().number
        if last_version is None:
            self._rebuild(source, covers=version)
        elif (added := source.added_since(last_version)) is not None:
            self._fold(added, source, covers=version)
        elif (changed := source.changed_since(last_version, source.key)) is not None:
            self._revise(changed, source, covers=version)
        else:
            self._rebuild(source, covers=version)

    def rebuild(self) -> None:
        """Force a full rebuild, even if the summary is up to date."""
        source = self.source.pinned()
        self._rebuild(source, covers=source.current().number)

    @abstractmethod
    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        """Recompute the summary from all source rows and overwrite it."""

    def _fold(self, added: DataFrame, source: PartitionedTable, covers: int) -> None:
        """Incrementally apply the ``added`` rows, whose keys are all new."""
        self._revise(added, source, covers)

    def _revise(
        self, changed: DataFrame, source: PartitionedTable, covers: int
    ) -> None:
        """Apply the inserts and updates in ``changed``. Defaults to a full rebuild."""
        self._rebuild(source, covers)
