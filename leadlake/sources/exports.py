"""The export directory, which stores extracts for loading.

Each extract is a versioned directory, so overwrites and appends are atomic::

    exports/
      Contacts/
        batch-5f0c.../Contacts_part_<step><task><number>.csv
        _receipts/batch-5f0c.../part-00000.snappy.parquet
        _versions/00000002.json
      _manifests/batch-91ab.../Contacts.manifest.json

Shards and manifests may also be stored in the root, for compatibility with tools that rely only on
file names. Replaced shards are never deleted. They are archived with a suffix that loaders ignore.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.errors import AuditError
from leadlake.functions import times
from leadlake.model import Table
from leadlake.operators import audit
from leadlake.session import create_local_df, new_scratch_path, stage
from leadlake.sources import manifests, pieces, shards
from leadlake.sources.files import Folder
from leadlake.sources.tables import VersionedFolder
from leadlake.tasks.shard_files import NUMBER_DIGITS, ARCHIVED_SUFFIX


class ExportFolder:
    """Writes and reads extracts, and finalizes them with an audit and a manifest.

    Files larger than ``piece_bytes`` are read in splits, except by :meth:`files`.
    """

    def __init__(
        self, spark: SparkSession, path: str, piece_bytes: int = pieces.PIECE_BYTES
    ):
        self.spark = spark
        self.path = path
        self.piece_bytes = piece_bytes
        self._root = Folder(spark, path)

    def extract(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def extract_names(self, prefix: str = "") -> list[str]:
        """List the versioned extracts written by this class."""
        return self._root.matching(f"{prefix}*/_versions")

    def notes(self, name: str) -> dict[str, Any]:
        """Return the latest progress metadata recorded by the extract's writer."""
        return self.extract(name).current().notes

    def is_sealed(self, name: str) -> bool:
        """Return whether the extract's job completed and audited it.

        A manifest alone does not guarantee this.
        """
        return self.notes(name).get("finished", False)

    def write(
        self,
        rows: DataFrame,
        table: Table,
        name: str | None = None,
        shard_size: int | None = shards.SHARD_SIZE,
        append: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite or append to an extract without finalizing it.

        ``name`` defaults to the table's full extract.
        """
        name = name or table.entity
        extract = self.extract(name)
        version = extract.current()
        batch = extract.new_batch()
        retained, (path,) = version.batches if append else [], extract.paths([batch])
        stats_path = self._receipts(name, batch)
        shards.write_shards(
            rows, table, path, name, stats_path, shard_size, step=len(retained) + 1
        )
        if not append:
            self._retire_loose(name)
        extract.publish(version, [*retained, batch], notes)
        self._retire_superseded(name)

    def replace_in_place(
        self,
        rows: DataFrame,
        table: Table,
        extracted_at: datetime | None,
        shard_size: int,
    ) -> None:
        """Replace the table's full extract with ``rows``, as finalized shards in the export root.

        Rows that would fail the audit raise an error before anything is modified. The old manifest
        is archived first and the new one written last, so an extract with a manifest is complete.
        If ``extracted_at`` is None, the old manifest's value is reused so that high-water marks
        are unchanged.
        """
        name = table.entity
        if invalid_count := audit.find_invalid_lines(
            shards.format_csv_rows(rows, table), table
        ).count():
            raise AuditError(
                f"the audit failed for {name} ({invalid_count} faulty rows)"
            )
        extracted_at = extracted_at or self._extracted_at(name)

        extract = self.extract(name)
        if (version := extract.current()).number:
            extract.publish(version, [], {})
        self._retire_superseded(name)
        self._retire_loose(name)
        stats_path = new_scratch_path(self.spark, "receipts")
        shards.write_shards(
            rows, table, self.path, name, stats_path, shard_size, step=0
        )
        splits_df = self._pieces_of(
            [f"{self.path}/{name}_part_{'[0-9]' * NUMBER_DIGITS}.csv"]
        )
        entries_df = self._inspect(
            splits_df, [stats_path], {name: extracted_at}, shard_size
        )
        manifest_dir = f"_manifests/{extract.new_batch()}"
        for file in manifests.write_manifests(
            entries_df, f"{self.path}/{manifest_dir}"
        ):
            self._root.rename(f"{manifest_dir}/{file}", file)

    def _extracted_at(self, name: str) -> datetime | None:
        entries_df = self.manifest_entries().filter(F.col("extract_name") == name)
        (micros,) = entries_df.agg(F.unix_micros(F.max("extracted_at_utc"))).first()
        return None if micros is None else times.instant_of(micros)

    def _receipts(self, name: str, batch: str) -> str:
        return f"{self.path}/{name}/_receipts/{batch}"

    def _retire_superseded(self, name: str) -> None:
        for path in self.extract(name).superseded():
            shards.archive_shards(Folder(self.spark, path), name)

    def _retire_loose(self, name: str) -> None:
        """Archive an extract's root-level files: manifest, resume state and shards."""
        root = self._root
        archive_dir = f"_retired/{VersionedFolder.new_batch()}/"
        for file in root.matching(f"{name}.*.json"):
            root.make(archive_dir)
            root.rename(file, f"{archive_dir}{file}{ARCHIVED_SUFFIX}")
        shards.archive_shards(root, name, archive_dir)

    def seal(
        self, extracted_at: Mapping[str, datetime], shard_size: int | None
    ) -> None:
        """Audit the named extracts and write their manifests only if all of them pass."""
        self.add_manifests(self.inspect(extracted_at, shard_size))

    def inspect(
        self, extracted_at: Mapping[str, datetime], shard_size: int | None
    ) -> DataFrame:
        """Audit the named extracts on disk and return their manifest entries."""
        stats_paths = [
            self._receipts(name, batch)
            for name in extracted_at
            for batch in self.extract(name).current().batches
        ]
        splits_df = self._pieces_of(self.shard_folders(*extracted_at))
        return self._inspect(splits_df, stats_paths, extracted_at, shard_size)

    def _pieces_of(self, paths: list[str]) -> DataFrame:
        return pieces.read_file_splits(
            self.spark, *paths, piece_bytes=self.piece_bytes, with_empty=False
        )

    def _inspect(
        self,
        splits_df: DataFrame,
        stats_paths: list[str],
        extracted_at: Mapping[str, datetime | None],
        shard_size: int | None,
    ) -> DataFrame:
        """Audit shards, reconcile them with committed write stats and return manifest entries."""
        stats_df = shards.read_shard_stats(self.spark, *stats_paths)
        findings = stage(
            audit.file_findings(splits_df).join(stats_df, "file_name", "full")
        )
        mismatch_count, issue_count = findings.measure(
            F.count_if(~F.equal_null("size", "byte_count")),
            F.sum("wrong_width_rows") + F.sum("field_issues"),
        )
        if mismatch_count:
            raise AuditError(
                f"{mismatch_count} shards in {self.path} are not as they were written"
            )
        if issue_count:
            audit.require_audit_passed(audit.gate(findings.rows))
        shards_df = findings.rows.select(
            *stats_df.columns, shards.extract_name()
        ).withColumns(
            {
                "header_fingerprint": manifests.header_fingerprint(),
                "modified_at_utc": F.lit(None),
            }
        )
        extract_times_df = create_local_df(
            self.spark,
            extracted_at.items(),
            "extract_name string, extracted_at_utc timestamp",
        )
        entries_df = manifests.with_extract_totals(shards_df).join(
            extract_times_df, "extract_name"
        )
        return entries_df.withColumn(
            "shard_size", F.coalesce(F.lit(shard_size), "fullest_shard")
        )

    def add_manifests(self, entries_df: DataFrame, finished: bool = True) -> None:
        """Write manifests from ``entries_df`` and attach each to its extract, in name order.

        Only the job that wrote and audited an extract should mark it as ``finished``.
        """
        manifest_dir = f"_manifests/{VersionedFolder.new_batch()}"
        for file in manifests.write_manifests(
            entries_df, f"{self.path}/{manifest_dir}"
        ):
            extract = self.extract(file.removesuffix(manifests.MANIFEST_SUFFIX))
            version = extract.current()
            if version.number:
                notes = {
                    **version.notes,
                    "manifest": f"{manifest_dir}/{file}",
                    "finished": finished,
                }
                extract.publish(version, version.batches, notes)
            elif not self._root.exists(file):
                self._root.rename(f"{manifest_dir}/{file}", file)

    def shard_folders(self, *names: str) -> list[str]:
        """Return the directories containing the current shards of the named extracts."""
        extracts = map(self.extract, names)
        return [
            path
            for extract in extracts
            for path in extract.paths(extract.current().batches)
        ]

    def files_of(self, *names: str) -> DataFrame:
        """Read the current shards of the named extracts, one row per file."""
        return shards.read_shard_files(self.spark, *self.shard_folders(*names))

    def files(self) -> DataFrame:
        """Read all current shards, one row per file."""
        return shards.read_shard_files(self.spark, *self._places())

    def pieces(self) -> DataFrame:
        """Read all current shards as splits, to audit, load or repair files of any size."""
        return pieces.read_file_splits(
            self.spark, *self._places(), piece_bytes=self.piece_bytes
        )

    def outlines(self) -> DataFrame:
        """Read file stats for all current shards, of any size, to build and verify manifests."""
        return pieces.read_file_stats(
            self.spark, *self._places(), piece_bytes=self.piece_bytes
        )

    def _places(self) -> list[str]:
        return self.shard_folders(*self.extract_names()) + self._loose(".csv")

    def manifest_entries(self) -> DataFrame:
        """Read the entries of all current manifests."""
        relative_paths = (
            self.notes(name).get("manifest") for name in self.extract_names()
        )
        versioned_paths = [
            f"{self.path}/{manifest}" for manifest in relative_paths if manifest
        ]
        root_df = manifests.read_manifests(
            self.spark, *self._loose(manifests.MANIFEST_SUFFIX)
        )
        return manifests.read_manifests_by_line(
            self.spark, *versioned_paths
        ).unionByName(root_df)

    def _loose(self, suffix: str) -> list[str]:
        """Return a glob for root-level files with ``suffix``, or an empty list if none match."""
        return [f"{self.path}/*{suffix}"] if self._root.has_any(f"*{suffix}") else []
