"""Validate rows before loading and quarantine the invalid ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.errors import AuditError
from leadlake.model import Table
from leadlake.operators import audit
from leadlake.operators.merge import filter_new_rows
from leadlake.session import StagedDataset, stage
from leadlake.sources import shards
from leadlake.warehouse import WarehouseStore


@dataclass(frozen=True)
class ValidatedRows:
    """Rows for one table, parsed once and staged. ``rejection`` is null for valid rows."""

    table: Table
    rows: DataFrame
    read: int
    rejected: int

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.isnull("rejection.reason")).drop("rejection")

    def set_aside(self, store: WarehouseStore) -> None:
        """Quarantine the rejected rows for manual repair. Reruns do not add duplicates.

        Every new export reuses the same file names, so the deduplication key includes row content.
        """
        if self.rejected:
            quarantine_table = store.rejected(self.table)
            digest = F.sha2(F.to_json("rejection"), 256).alias("digest")
            details_df = self.rows.filter(F.isnotnull("rejection.reason")).select(
                digest, "rejection.*"
            )
            rejected = StagedDataset(details_df, self.rejected)
            quarantine_table.append(
                filter_new_rows(
                    rejected, quarantine_table.read(missing_ok=True), "digest"
                )
            )


def validate_shards(files: DataFrame, table: Table, **metrics: Column) -> ValidatedRows:
    """Parse CSV shards into typed rows, rejecting wrong field counts and null required values."""
    origin = F.col("file_name")
    content = F.col("row_text")
    rejection = _build_rejection(
        table, origin, F.col("row_no"), content, F.col("wrong_width")
    )
    typed_df = shards.parse_typed_rows(files, table, **metrics)
    validated_df = typed_df.select(
        *table.columns, *shards.FILE_ORDER, rejection, *metrics
    )
    staged = stage(validated_df)
    (rejected_count,) = staged.measure(F.count("rejection.reason"))
    return ValidatedRows(table, staged.rows, staged.count, rejected_count)


def validate_records(records: DataFrame, table: Table) -> ValidatedRows:
    """Validate cleaned API records, rejecting individual records that lack a required value.

    An unsafe cell indicates a gap in the cleaning logic, so it fails the whole job.
    """
    origin = F.concat(F.lit("page "), F.col("page_id").cast("string"))
    content = F.to_json(F.struct(*table.columns), {"timeZone": "UTC"})
    validated_df = records.select(
        "*",
        _build_rejection(
            table, origin, F.col("record_no"), content, wrong_width=F.lit(False)
        ),
        audit.row_issue_count(table).alias("issues"),
    )
    staged = stage(validated_df)
    rejected_count, issue_count = staged.measure(
        F.count("rejection.reason"), F.sum("issues")
    )
    if issue_count:
        raise AuditError(
            f"the audit failed for cleaned {table.entity} ({issue_count} issues)"
        )
    return ValidatedRows(
        table, staged.rows.drop("issues"), staged.count, rejected_count
    )


def _build_rejection(
    table: Table, origin: Column, row_no: Column, content: Column, wrong_width: Column
) -> Column:
    """Build a struct of the row's origin and first rejection reason, or null if it is valid."""
    required_columns = (field.name for field in table.fields if field.required)
    first_missing_column = F.coalesce(
        *(F.when(F.isnull(name), name) for name in required_columns)
    )
    reason = (
        F.when(wrong_width, "wrong_width")
        .when(F.isnull(table.key), "missing_key")
        .when(first_missing_column.isNotNull(), "missing_required")
    )
    details = F.struct(
        origin.alias("origin"),
        row_no.cast("long").alias("row_no"),
        reason.alias("reason"),
        F.when(~wrong_width, first_missing_column).alias("column_name"),
        content.alias("content"),
    )
    return F.when(reason.isNotNull(), details).alias("rejection")
