"""Data quality checks on CSV shards and cleaned rows, for issues that would break a bulk load.

:func:`file_findings` checks each file in place and aggregates the results into one row. Reports
are views of that row. Used alone, a report runs only its own checks, as Spark prunes the rest;
when the findings are staged first, all reports share a single pass over the files.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.errors import AuditError
from leadlake.functions import csv_text, text
from leadlake.functions.rates import total
from leadlake.model import Table
from leadlake.operators.ranking import top_k_per_group
from leadlake.session import stage
from leadlake.sources import shards

LONG_CELL_THRESHOLD = 1_000
MAX_EXAMPLES = 5

# A known-safe cell: printable ASCII and NFC-stable characters, with no leading or trailing space.
_PRINTABLE_CHARS = re.escape(
    "".join(chr(code) for code in range(32, 127) if chr(code) not in '",')
)
_SAFE_CELL_PATTERN = (
    rf'(?>"(?! )(?:[,{_PRINTABLE_CHARS}]+|""|{text.NFC_STABLE_CHAR_PATTERN})*+(?<! )"'
    rf"|(?! )(?:[{_PRINTABLE_CHARS}]+|{text.NFC_STABLE_CHAR_PATTERN})*+(?<! ))"
)


def audit_file_bytes(files: DataFrame) -> DataFrame:
    """Run the byte-level checks of :func:`file_findings`, without parsing cells or shuffling."""
    logical_rows = F.size(csv_text.split_rows(F.col("file_bytes"))).cast("long")
    return files.withColumns({**_byte_checks(), "logical_rows": logical_rows}).drop(
        "file_bytes"
    )


def file_findings(files: DataFrame, long_cell: int = LONG_CELL_THRESHOLD) -> DataFrame:
    """Return one row of audit findings per file. Input files may be split into chunks."""
    if not shards.has_split_columns(files):
        return _compute_findings(files, long_cell, _byte_checks())
    per_chunk = _compute_findings(
        files, long_cell, _byte_checks("lent_bytes"), *shards.SPLIT_POSITION_COLUMNS
    )
    return _merge_chunk_findings(stage(per_chunk).rows)


def _compute_findings(
    files: DataFrame, long_cell: int, byte_checks: dict[str, Column], *chunk_keys: str
) -> DataFrame:
    """Compute the findings per file or chunk.

    A single regex validates nearly all rows, so only the remaining ones are parsed into cells.
    """
    file_metrics = {**byte_checks, "header_fields": F.size("header")}
    rows = shards.split_csv_rows(
        shards.with_header(files)
        .withColumns(file_metrics)
        .withColumn("sound_row", _valid_row_pattern())
    )
    is_long = F.octet_length("row_text") > long_cell
    needs_parsing = is_long | (F.regexp_instr("row_text", F.col("sound_row")) == 0)
    # Keep the header row so that a file without findings is still reported.
    candidates = rows.filter(
        F.when(shards.is_data_row(), needs_parsing).otherwise(True)
    )

    def top_examples(findings: Column) -> Column:
        return F.slice(F.sort_array(findings), 1, MAX_EXAMPLES)

    # Each collected list is bounded by one file or chunk, which already fits in a single row.
    return (
        shards.with_cells(candidates)
        .withColumns(_row_checks(long_cell))
        .groupBy("file_name", *chunk_keys)
        .agg(
            *(F.max(name).alias(name) for name in (*file_metrics, "logical_rows")),
            F.greatest(F.max("logical_rows") - 1, F.lit(0)).alias("data_rows"),
            F.count("wrong_row").alias("wrong_width_rows"),
            top_examples(F.collect_list("wrong_row")).alias("wrong_rows"),
            F.count_if("empty_key").alias("empty_key_rows"),
            total(F.array_size("unsafe_cells")).alias("field_issues"),
            F.flatten(F.collect_list("unsafe_cells")).alias("unsafe_cells"),
            top_examples(F.flatten(F.collect_list("long_cells"))).alias("long_cells"),
        )
    )


def _merge_chunk_findings(chunks: DataFrame) -> DataFrame:
    """Merge per-chunk findings into per-file findings. Array sizes do not grow with file size."""
    sum_columns = ["size", "nul_bytes", "crlf_count", "physical_lines", "data_rows"]
    sum_columns += ["wrong_width_rows", "empty_key_rows", "field_issues"]
    files = chunks.groupBy("file_name").agg(
        *(
            F.min(name).alias(name)
            for name in ("has_bom", "valid_utf8", "header_fields")
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
        (F.sum("data_rows") + F.least(F.max("logical_rows"), F.lit(1))).alias(
            "logical_rows"
        ),
    )

    def top_examples(name: str) -> DataFrame:
        items = chunks.select("file_name", F.explode(name).alias("item"))
        return top_k_per_group(items, "file_name", ["item"], MAX_EXAMPLES, "item")

    counts = field_report(chunks).withColumn(
        "item", F.struct("column_name", "issue", "cells")
    )
    examples = {name: top_examples(name) for name in ("wrong_rows", "long_cells")}
    for name, items in (examples | {"unsafe_cells": counts}).items():
        per_file = items.groupBy("file_name").agg(
            F.sort_array(F.collect_list("item")).alias(name)
        )
        files = files.join(per_file, "file_name", "left")
    return files


@cache
def _byte_checks(lent: str | None = None) -> dict[str, Column]:
    """Build the byte-level check expressions for a file or chunk.

    ``lent`` names the column holding the number of bytes prepended to a chunk. All checks except
    the BOM check skip that prefix.
    """
    content = (
        F.substr("file_bytes", F.col(lent).cast("int") + 1)
        if lent
        else F.col("file_bytes")
    )
    return {
        "has_bom": csv_text.has_byte_order_mark(F.col("file_bytes")),
        "size": F.octet_length(content).cast("long"),
        "nul_bytes": csv_text.count_bytes(content, "\0"),
        "valid_utf8": F.is_valid_utf8(content.cast("string")),
        "crlf_count": csv_text.count_bytes(content, "\r\n"),
        "physical_lines": csv_text.count_bytes(content, "\n"),
    }


@cache
def _row_checks(long_cell: int) -> dict[str, Column]:
    is_data = shards.is_data_row()
    width = F.size("cells")
    has_wrong_width = is_data & (width != F.col("header_fields"))
    return {
        "wrong_row": F.when(has_wrong_width, F.struct("row_no", width.alias("width"))),
        "empty_key": is_data & (F.get("cells", 0) == ""),
        "unsafe_cells": F.when(is_data, _unsafe_cells()),
        "long_cells": F.when(is_data, _long_cells(long_cell)),
    }


def _valid_row_pattern() -> Column:
    """Build a per-file regex matching rows with a key and exactly one safe cell per column."""
    remaining_cells = F.greatest(F.col("header_fields") - 1, F.lit(0)).cast("string")
    prefix = rf"\A(?=\w){_SAFE_CELL_PATTERN}(?:,{_SAFE_CELL_PATTERN}){{"
    suffix = r"}+\z"
    pattern = F.concat(F.lit(prefix), remaining_cells, F.lit(suffix))
    return F.when(F.col("header_fields") > 0, pattern).otherwise("(?!)")


def _column_name(position: Column) -> Column:
    """Return the header name at ``position``, or a fallback like ``col22`` if out of range."""
    fallback = F.concat(F.lit("col"), position.cast("string"))
    return F.coalesce(F.get("header", position), fallback).alias("column_name")


def _unsafe_cells() -> Column:
    def find_issues(cell: Column, position: Column) -> Column:
        names = F.when(text.may_have_issues(cell), text.issue_names(cell)).otherwise(
            F.array()
        )
        column_name = _column_name(position)
        count = F.lit(1).cast("long").alias("cells")
        return F.transform(
            names, lambda name: F.struct(column_name, name.alias("issue"), count)
        )

    return F.flatten(F.transform("cells", find_issues))


def _long_cells(long_cell: int) -> Column:
    """Return a row's long cells as structs that sort longest first, then by row and position."""

    def to_struct(cell: Column, position: Column) -> Column:
        neg_length = (-F.length(cell)).alias("minus_length")
        return F.struct(
            neg_length, "row_no", position.alias("position"), _column_name(position)
        )

    return F.filter(
        F.transform("cells", to_struct), lambda cell: cell["minus_length"] < -long_cell
    )


def byte_report(findings: DataFrame) -> DataFrame:
    """Report each file's encoding, line endings and count of newlines embedded in quoted cells."""
    lines = F.col("physical_lines")
    return findings.select(
        "file_name",
        "has_bom",
        "nul_bytes",
        "valid_utf8",
        "crlf_count",
        (lines - F.col("crlf_count")).alias("bare_lf_count"),
        "physical_lines",
        "logical_rows",
        F.greatest(lines - F.col("logical_rows"), F.lit(0)).alias("embedded_newlines"),
    )


def row_report(findings: DataFrame) -> DataFrame:
    """Report the number of rows per file with the wrong column count or an empty key.

    The first few rows with the wrong column count are listed as ``row:width``.
    """
    examples = F.transform(
        "wrong_rows", lambda row: F.concat_ws(":", row["row_no"], row["width"])
    )
    return findings.select(
        "file_name",
        "header_fields",
        "data_rows",
        "wrong_width_rows",
        text.null_if_empty(F.array_join(examples, ",")).alias("first_wrong_rows"),
        "empty_key_rows",
    )


def field_report(findings: DataFrame) -> DataFrame:
    """Count unsafe cells per file, column and issue. A cell may have several issues."""
    cells = findings.select("file_name", F.inline("unsafe_cells"))
    return cells.groupBy("file_name", "column_name", "issue").agg(
        F.sum("cells").alias("cells")
    )


def long_cell_report(findings: DataFrame) -> DataFrame:
    """Report each file's longest cells, which might overflow a database column."""
    return findings.select(
        "file_name", F.posexplode("long_cells").alias("place", "cell")
    ).select(
        "file_name",
        (F.col("place") + 1).alias("length_rank"),
        "cell.row_no",
        "cell.column_name",
        (-F.col("cell.minus_length")).alias("cell_length"),
    )


def gate(findings: DataFrame, strict: bool = False) -> DataFrame:
    """Return each extract's issue counts and whether it ``passed`` the pre-load quality gate.

    Rows with the wrong column count and unsafe cells are issues. With ``strict``, so are rows with
    an empty key and files that lack the byte order mark or are not valid UTF-8.
    """
    issues = F.sum("wrong_width_rows") + F.sum("field_issues")
    if strict:
        issues += F.sum("empty_key_rows") + F.count_if(
            ~F.col("has_bom") | ~F.col("valid_utf8")
        )
    return findings.groupBy(shards.extract_name()).agg(
        F.count("*").alias("files"),
        *(
            F.sum(name).alias(name)
            for name in ("data_rows", "wrong_width_rows", "field_issues")
        ),
        issues.alias("total_issues"),
        (issues == 0).alias("passed"),
    )


def require_audit_passed(gate_results: DataFrame) -> None:
    """Raise :class:`AuditError` if any extract failed the gate, listing the first few failures."""
    failed = (
        gate_results.filter(~F.col("passed")).orderBy("extract_name").take(MAX_EXAMPLES)
    )
    if failed:
        summary = ", ".join(
            f"{row.extract_name} ({row.total_issues} issues)" for row in failed
        )
        raise AuditError(f"the audit failed for {summary}")


def find_invalid_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return a table's exported lines (``row_text``) with a wrong column count or an unsafe cell.

    Lines can be read from a file of any size. A row with an embedded newline spans several lines,
    the first with too few columns, so invalid lines exist if and only if the gate would fail.
    """
    with_width = lines.withColumn("header_fields", F.lit(len(table.fields)))
    candidates = shards.with_cells(
        with_width.filter(F.regexp_instr("row_text", _valid_row_pattern()) == 0)
    )
    is_unsafe = F.exists("cells", lambda cell: F.size(text.issue_names(cell)) > 0)
    return candidates.filter((F.size("cells") != len(table.fields)) | is_unsafe).select(
        "row_text"
    )


def issue_count(cells: Column) -> Column:
    """Count the issues in an array of cells."""
    return F.size(
        F.flatten(F.transform(F.filter(cells, text.may_have_issues), text.issue_names))
    )


def row_issue_count(table: Table) -> Column:
    """Count the issues in a typed row's text columns, for auditing rows not stored in a file."""
    return issue_count(
        F.array(*(field.name for field in table.fields if field.is_text))
    )


def profile_text_columns(df: DataFrame, table: Table) -> DataFrame:
    """Profile each text column of typed rows: non-empty count, max length and count per issue."""
    text_columns = [field.name for field in table.fields if field.is_text]
    cell = F.col("cell")
    issues = F.when(text.may_have_issues(cell), text.issue_names(cell))
    return (
        df.unpivot([], text_columns, "column_name", "cell")
        .withColumn("issues", issues)
        .groupBy("column_name")
        .agg(
            F.count_if(cell != "").alias("filled_cells"),
            F.max(F.length(cell)).alias("longest_cell"),
            *(
                F.count_if(F.array_contains("issues", name)).alias(name)
                for name in text.ISSUE_CHECKS
            ),
        )
    )


def run_audit_file_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's encoding and line ending issues that would break a bulk loader."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return byte_report(audit_file_bytes(files))


def run_audit_shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's rows with the wrong column count or an empty key."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return row_report(file_findings(files))


def run_audit_shard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsafe cells per shard, column and issue type."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return field_report(file_findings(files))


def run_audit_long_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's five longest cells over 1,000 characters."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return long_cell_report(file_findings(files))
