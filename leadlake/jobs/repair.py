"""Repair CSV shards that fail the audit, without re-extracting the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import csv_text, text
from leadlake.operators import audit
from leadlake.operators.joins import join_skewed
from leadlake.session import new_scratch_path, stage
from leadlake.sources import manifests, shards
from leadlake.sources.exports import ExportFolder
from leadlake.sources.files import Folder
from leadlake.sources.tables import StoredTable

QUARANTINE_SCHEMA = "file_name string, row_no bigint, row_text string"


def repair_shards(
    files: DataFrame, path: str, manifest_entries: DataFrame | None = None
) -> DataFrame:
    """Write repaired, audited copies of ``files`` and their manifests to the new folder ``path``.

    Only unsafe cells are cleaned. Rows with the wrong field count are quarantined in the table
    ``<path>/_set_aside``. Returns every data row with its ``outcome`` (``kept``, ``repaired`` or
    ``set_aside``), its ``cells_repaired`` count and the ``csv_line`` written for it.

    A repair is not a new extraction, so manifests keep the original extraction time. It comes from
    ``manifest_entries`` if given, falling back to the increment name, then the oldest source file.

    Files may be passed as splits, which are repaired in parallel and concatenated by a single task.
    """
    spark = files.sparkSession
    repaired_df = stage(_repair_rows(files)).rows
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_no", "csv_line")))[
        "csv_line"
    ]
    lines = F.transform(
        sorted_lines, lambda line: F.concat(line, F.lit(csv_text.LINE_END))
    )
    bom = F.when(F.col("rows_before") == 0, csv_text.BYTE_ORDER_MARK).otherwise("")
    content = F.concat(bom, F.array_join(lines, "")).cast("binary")
    # collect_list is bounded: each group is one file or split, which already fit in a single row.
    parts_df = repaired_df.groupBy("file_name", "rows_before").agg(
        content.alias("file_bytes")
    )
    Folder(spark, path).create_from(
        parts_df, "rows_before" if shards.has_split_columns(files) else None
    )

    data_rows = repaired_df.filter(shards.is_data_row())
    quarantine_table = StoredTable(spark, f"{path}/_set_aside", QUARANTINE_SCHEMA)
    quarantine_table.replace(data_rows.filter(F.isnull("csv_line")))
    _write_manifests(ExportFolder(spark, path), files, manifest_entries)
    outcome = (
        F.when(F.isnull("csv_line"), "set_aside")
        .when(F.col("cells_repaired") > 0, "repaired")
        .otherwise("kept")
    )
    outcomes_df = data_rows.withColumn("outcome", outcome)
    return outcomes_df.select(
        *shards.FILE_ORDER, "outcome", "cells_repaired", "csv_line"
    )


def _repair_rows(files: DataFrame) -> DataFrame:
    """Return all rows, including headers, with a ``csv_line`` or, if malformed, ``row_text``."""

    def is_unsafe(cell: Column) -> Column:
        has_issues = text.may_have_issues(cell) & (F.size(text.issue_names(cell)) > 0)
        return shards.is_data_row() & has_issues

    def repair_cell(cell: Column, unsafe: Column) -> Column:
        return F.when(unsafe, text.clean_text(cell)).otherwise(cell)

    if not shards.has_split_columns(files):
        files = files.withColumns(
            dict.fromkeys(shards.SPLIT_POSITION_COLUMNS, F.lit(0))
        )
    has_valid_width = F.size("cells") == F.size("header")
    cells = F.transform(
        F.zip_with("cells", "unsafe", repair_cell), csv_text.quote_if_needed
    )
    # Quote a single empty cell, or it would be parsed as a row with no fields.
    is_single_empty_cell = (F.col("line") == "") & (F.size("cells") == 1)
    line = F.when(is_single_empty_cell, '""').otherwise(F.col("line"))
    return (
        shards.with_cells(shards.split_csv_rows(shards.with_header(files)))
        .filter(shards.is_data_row() | (F.col("lent_bytes") == 0))
        .withColumn("unsafe", F.transform("cells", is_unsafe))
        .withColumn("line", F.array_join(cells, ",", ""))
        .select(
            *shards.FILE_ORDER,
            "rows_before",
            (
                F.size(F.array_remove("unsafe", False)) * has_valid_width.cast("int")
            ).alias("cells_repaired"),
            F.when(has_valid_width & F.isnotnull("row_text"), line).alias("csv_line"),
            F.when(~has_valid_width, F.col("row_text")).alias("row_text"),
        )
    )


def _write_manifests(
    exports: ExportFolder, source_files: DataFrame, manifest_entries: DataFrame | None
) -> None:
    audit.require_audit_passed(audit.gate(audit.file_findings(exports.pieces())))
    times_df = source_files.groupBy(shards.extract_name()).agg(
        F.min("modified_at_utc").alias("oldest")
    )
    candidate_times = [shards.increment_time(), F.col("oldest")]
    if manifest_entries is not None:
        manifest_times_df = manifest_entries.groupBy("extract_name").agg(
            F.max("extracted_at_utc").alias("noted")
        )
        times_df = times_df.join(manifest_times_df, "extract_name", "left")
        candidate_times = [F.col("noted"), *candidate_times]
    extract_times = stage(
        times_df.select(
            "extract_name", F.coalesce(*candidate_times).alias("extracted_at_utc")
        )
    )
    shard_stats_df = manifests.with_extract_totals(
        stage(manifests.measure_shards(exports.outlines())).rows
    )
    new_entries_df = join_skewed(
        shard_stats_df, extract_times, "extract_name", ["file_name"], "left"
    )
    exports.add_manifests(
        new_entries_df.withColumn("shard_size", F.col("fullest_shard"))
    )


def run_repair_export_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of all shards to a new folder and return each row's outcome."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return repair_shards(files, new_scratch_path(spark, "repaired"))
