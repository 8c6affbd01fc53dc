"""Versioned Parquet tables with atomic overwrites, appends and upserts.

Every write goes to a new subfolder, called a batch. Only once the write completes does a small
commit marker list the batches that now make up the table::

    crm_contacts/
      batch-5f0c.../part-00000.snappy.parquet
      delta-91ab.../part-00000.snappy.parquet
      _versions/00000002.json

A delta is a batch whose rows replace earlier ones with the same key (merge-on-read), so an upsert
writes only its own rows. A job that fails before committing leaves the table unchanged, and readers
keep the snapshot they opened. A marker also records the appended batch under ``added``, so
summaries can track appends and merges incrementally. Assumes one writer per table at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.operators import merge
from leadlake.session import StagedDataset, create_local_df
from leadlake.sources.files import Folder

BASE, BATCH, DELTA = KINDS = "base", "batch", "delta"
# Above this many appended batches, or deltas, the smaller ones are compacted into one.
MOST_BATCHES = 8
# If the deltas reach this fraction of the table's rows by then, rewrite the whole table instead.
MAX_DELTA_RATIO = 0.2
# Number of versions for which a stream retains a superseded batch, for readers still using it.
KEPT_VERSIONS = 12


@dataclass(frozen=True)
class Version:
    """A dataset's active batches and commit metadata (``notes``), such as writer progress."""

    number: int = 0
    batches: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


def _commit_marker_name(number: int) -> str:
    return f"{number:08d}.json"


class VersionedFolder:
    """A folder of immutable batches whose latest commit marker lists the active ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._markers = Folder(spark, f"{path}/_versions")

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        upper_bound = 1
        while self._markers.exists(_commit_marker_name(upper_bound)):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        next_number = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._markers.exists(_commit_marker_name(n)),
        )
        return self.version(next_number - 1)

    def version(self, number: int) -> Version:
        return Version(
            **json.loads(self._markers.read_text(_commit_marker_name(number)))
        )

    def publish(
        self, previous: Version, batches: Sequence[str], notes: dict[str, Any]
    ) -> Version:
        """Commit ``batches`` as the next version. Fails if ``previous`` is no longer the latest."""
        version = Version(previous.number + 1, list(batches), notes)
        self._markers.create_text(
            _commit_marker_name(version.number), json.dumps(vars(version))
        )
        return version

    def superseded(self) -> list[str]:
        """List the inactive batch folders, for a retention policy to delete between runs."""
        inactive = set(self._folder.names()) - set(self.current().batches)
        return self.paths(sorted(name for name in inactive if name.startswith(KINDS)))

    def paths(self, batches: Sequence[str]) -> list[str]:
        return [f"{self.path}/{batch}" for batch in batches]

    @staticmethod
    def new_batch() -> str:
        return f"{BATCH}-{uuid.uuid4().hex}"


class StoredTable(VersionedFolder):
    """A versioned Parquet table with a declared schema.

    ``seed`` is the path to plain Parquet data used as the table's initial contents. It is read in
    place rather than copied, so appending to a very large table writes only the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        seed: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.seed = seed
        # Maps each batch written by this instance to the last version in which it was active.
        self._written: dict[str, int | None] = {}
        self._pinned: Version | None = None

    def publish(
        self, previous: Version, batches: Sequence[str], notes: dict[str, Any]
    ) -> Version:
        version = super().publish(previous, batches, notes)
        self._written |= {
            batch: version.number for batch in batches if batch in self._written
        }
        return version

    def current(self) -> Version:
        if self._pinned:
            return self._pinned
        version = super().current()
        if version.number == 0 and self.seed:
            seed = Folder(self.spark, self.seed)
            if seed.exists():
                return Version(notes={"seed": seed.uri()})
        return version

    def pinned(self) -> Self:
        """Return a snapshot pinned to the current version, for repeatable reads."""
        snapshot = copy.copy(self)
        snapshot._pinned = self.current()
        return snapshot

    def exists(self) -> bool:
        return self.current() != Version()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(Version(), [], {})

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read the current rows. With ``missing_ok``, a missing table reads as empty."""
        version = self._existing(missing_ok)
        base_rows = self._before_deltas(version)
        changes = self._changes(version)
        if changes is None:
            return base_rows
        return merge.upsert(base_rows, changes, version.notes["key"]).select(
            *self.schema.names
        )

    def count(self) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        return self.read().count() if self.exists() else 0

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        return self._scan(self.paths(batches))

    def added_since(self, number: int) -> DataFrame | None:
        """Return the rows appended after version ``number``, regardless of later compactions.

        Returns None if rows were also replaced, or if the appended batches have been deleted.
        """
        batches = self._written_since(number)
        if batches is None or any(batch.startswith(DELTA) for batch in batches):
            return None
        return self.read_batches(batches)

    def changed_since(self, number: int, key: str) -> DataFrame | None:
        """Return the latest row for each key appended or upserted after version ``number``.

        Returns None if the table was overwritten, or if those batches have been deleted.
        """
        batches = self._written_since(number)
        return (
            None
            if batches is None
            else self._latest_rows(batches, key).drop("_delta_no")
        )

    def replace(self, rows: DataFrame, **notes: Any) -> StagedDataset:
        """Overwrite the table with ``rows`` and return the written rows.

        As in :meth:`append` and :meth:`upsert`, ``notes`` are committed atomically with the rows.
        """
        version = self.current()
        batch, written = self._write(rows, BATCH)
        self.publish(version, [batch], notes)
        return written

    def append(self, rows: DataFrame, **notes: Any) -> StagedDataset:
        """Append ``rows`` to the table and return the written rows."""
        return self._add(rows, BATCH, **notes)

    def upsert(self, rows: DataFrame, key: str, **notes: Any) -> StagedDataset:
        """Upsert ``rows``, which must be unique by ``key``, and return the written rows."""
        return self._add(rows, DELTA, key=key, **notes)

    def compact(self) -> None:
        """Rewrite the table as a single batch so readers do not have to merge deltas."""
        notes = self.current().notes | {"sizes": {}, "added": []}
        self.replace(
            self.read(), **{name: notes[name] for name in notes if name != "seed"}
        )

    def retire(self) -> None:
        """Delete inactive batches written by this instance that are uncommitted or past retention.

        Streams call this after each micro-batch to bound disk usage. Batches left by other runs
        are not deleted; :meth:`superseded` lists them.
        """
        version = self.current()
        for batch, last_active in list(self._written.items()):
            expired = (
                last_active is None or last_active + KEPT_VERSIONS < version.number
            )
            if expired and batch not in version.batches:
                self._folder.remove_subfolder(batch)
                del self._written[batch]

    def _existing(self, missing_ok: bool = False) -> Version:
        version = self.current()
        if version == Version() and not missing_ok:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _written_since(self, number: int) -> list[str] | None:
        """List the batches added after a version, oldest first, or None if any are unavailable."""
        latest, batches = self.current().number, []
        for version in map(self.version, range(number + 1, latest + 1)):
            if "added" not in version.notes:
                return None
            # An upsert records no added batch. Its delta is the last batch in the commit marker.
            added = version.notes["added"]
            batches += version.batches[-1:] if added is None else added
        return (
            batches
            if number <= latest and all(map(self._folder.exists, batches))
            else None
        )

    def _add(self, rows: DataFrame, kind: str, **notes: Any) -> StagedDataset:
        version = self.current()
        batch, written = self._write(rows, kind)
        if not written.count:
            if version == Version() or not notes.items() <= version.notes.items():
                self.publish(
                    version, version.batches, version.notes | notes | {"added": []}
                )
            return written
        sizes = {**version.notes.get("sizes", {}), batch: written.count}
        notes |= {"sizes": sizes, "added": [batch] if kind == BATCH else None}
        version = self.publish(
            version, [*version.batches, batch], version.notes | notes
        )
        if sum(batch.startswith(kind) for batch in sizes) > MOST_BATCHES:
            self._combine(version, kind)
        return written

    def _combine(self, version: Version, kind: str) -> None:
        sizes = version.notes["sizes"]
        to_compact = [batch for batch in sizes if batch.startswith(kind)]
        n_rows = sum(sizes[name] for name in to_compact)
        if (
            kind == DELTA
            and n_rows >= MAX_DELTA_RATIO * self._before_deltas(version).count()
        ):
            self.compact()
            return
        # Skip a batch that is larger than all later ones combined, to limit write amplification.
        while len(to_compact) > 2 and 2 * sizes[to_compact[0]] > n_rows:
            n_rows -= sizes[to_compact.pop(0)]
        if kind == DELTA:
            batch, written = self._write(
                self._latest_rows(to_compact, version.notes["key"]), kind
            )
        else:
            batch, written = self._write(self.read_batches(to_compact), kind)
        retained = [name for name in version.batches if name not in to_compact]
        sizes = {name: sizes[name] for name in retained if name in sizes} | {
            batch: written.count
        }
        self.publish(
            version, [*retained, batch], version.notes | {"sizes": sizes, "added": []}
        )

    def _before_deltas(self, version: Version) -> DataFrame:
        seed = [version.notes["seed"]] if "seed" in version.notes else []
        return self._scan(
            seed + self.paths([b for b in version.batches if b.startswith(BATCH)])
        )

    def _changes(self, version: Version) -> StagedDataset | None:
        """Return the latest row per key across the deltas, or None if there are no deltas."""
        if not (
            deltas := [batch for batch in version.batches if batch.startswith(DELTA)]
        ):
            return None
        key = version.notes["key"]
        sizes = version.notes["sizes"]
        return StagedDataset(
            self._latest_rows(deltas, key), sum(sizes[delta] for delta in deltas)
        )

    def _latest_rows(self, deltas: Sequence[str], key: str) -> DataFrame:
        if len(deltas) <= 1:
            return self.read_batches(deltas)
        numbered = (
            self.read_batches([delta]).withColumn("_delta_no", F.lit(delta_no))
            for delta_no, delta in enumerate(deltas)
        )
        return merge.last_per_key(
            reduce(DataFrame.unionByName, numbered), key, ["_delta_no"]
        )

    def _scan(self, paths: list[str], **options: bool) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths, **options)

    def _new_batch(self, kind: str) -> str:
        batch = self._folder.new_subfolder(kind)
        self._written[batch] = None
        return batch

    def _save(self, rows: DataFrame, batch: str) -> None:
        rows.write.parquet(f"{self.path}/{batch}")

    def _write(self, rows: DataFrame, kind: str) -> tuple[str, StagedDataset]:
        batch = self._new_batch(kind)
        self._save(rows.select(*self.schema.names), batch)
        return batch, StagedDataset(self.read_batches([batch]))
