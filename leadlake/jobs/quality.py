"""Export folder maintenance jobs: run the full audit and backfill missing manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import audit
from leadlake.operators.joins import join_skewed
from leadlake.session import checkpoint, map_concurrently, new_scratch_path, stage
from leadlake.sources import manifests, shards
from leadlake.sources.exports import ExportFolder
from leadlake.sources.manifests import ENTRY_SCHEMA
from leadlake.sources.tables import StoredTable

AUDIT_REPORTS = {
    "bytes": audit.byte_report,
    "rows": audit.row_report,
    "fields": audit.field_report,
    "long_cells": audit.long_cell_report,
}


def audit_files(files: DataFrame, findings_dir: str, strict: bool = False) -> DataFrame:
    """Audit ``files`` in one pass, write per-file findings, and return pass or fail per extract.

    Each report type gets its own table under ``findings_dir``. Audited files are not modified.
    """
    spark = files.sparkSession
    findings = stage(audit.file_findings(files)).rows

    def write_report(report_type: str) -> None:
        report = AUDIT_REPORTS[report_type](findings)
        StoredTable(spark, f"{findings_dir}/{report_type}", report.schema).replace(
            report
        )

    map_concurrently(spark, write_report, AUDIT_REPORTS)
    return audit.gate(findings, strict)


def build_manifests(
    files: DataFrame, entries: DataFrame, exports: ExportFolder
) -> DataFrame:
    """Backfill manifests for the extracts in ``files`` that were interrupted before writing one.

    Returns the shards listed in the new manifests. Missing metadata is inferred: the extraction
    time comes from the increment name, falling back to when the first file was written, and the
    shard size is that of the largest shard. An interrupted extract can still be resumed afterwards.
    """
    sealed = stage(entries.select("extract_name").distinct())
    extract_files = files.select("*", shards.extract_name())
    unlisted_files = join_skewed(
        extract_files, sealed, "extract_name", ["file_name"], "left_anti"
    )
    shard_stats = manifests.with_extract_totals(
        checkpoint(manifests.measure_shards(unlisted_files))
    )
    inferred_columns = {
        "extracted_at_utc": F.coalesce(shards.increment_time(), "first_written_utc"),
        "shard_size": F.col("fullest_shard"),
    }
    exports.add_manifests(shard_stats.withColumns(inferred_columns), finished=False)
    return shard_stats.select(
        "file_name",
        "extract_name",
        "row_count",
        "byte_count",
        "sha256",
        "extract_rows",
        "schema_fingerprint",
    )


def run_audit_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every shard, write the findings, and report which extracts may be loaded."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return audit_files(files, new_scratch_path(spark, "audit"))


def run_build_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing extract manifests and return the shards they list."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        f"{data_dir}/manifest_entries.parquet"
    )
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return build_manifests(files, entries, exports)
