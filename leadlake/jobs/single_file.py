"""Audit and load a table exported as a single CSV file of any size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.jobs import load, quality
from leadlake.jobs.screening import validate_shards
from leadlake.model import Table
from leadlake.operators import audit
from leadlake.session import execute_concurrently
from leadlake.sources import pieces
from leadlake.sources.files import Folder
from leadlake.warehouse import WarehouseStore

log = logging.getLogger(__name__)

MIN_SPLIT_BYTES = 64 << 10


def load_file(
    path: str, table: Table, store: WarehouseStore, piece_bytes: int | None = None
) -> DataFrame:
    """Overwrite a table with the rows of one CSV file and report each row's outcome.

    Returns one row per data row: its ``row_no``, ``field_count`` and ``field_issues``, its
    ``outcome`` (``rejected``, ``duplicate`` or ``loaded``) and, if loaded, its stored values.
    Audit findings are written to ``<warehouse>/file_audits/<table>`` and do not block the load. By
    default the file is divided into enough splits to use all cores.
    """
    spark = store.spark
    file = Folder(store.spark, path)
    if not file.is_file():
        raise FileNotFoundError(f"{path} is not a file")
    bytes_per_core = file.size() // spark.sparkContext.defaultParallelism
    piece_bytes = piece_bytes or min(
        max(bytes_per_core, MIN_SPLIT_BYTES), pieces.PIECE_BYTES
    )
    splits_df = pieces.read_file_splits(spark, path, piece_bytes=piece_bytes, named="*")

    metrics = {
        "field_count": F.size("cells"),
        "field_issues": audit.issue_count(F.col("cells")),
    }
    audit_result, validated = execute_concurrently(
        spark,
        lambda: quality.audit_files(
            splits_df, f"{store.path}/file_audits/{table.name}"
        ).first(),
        lambda: validate_shards(splits_df, table, **metrics),
    )
    log.log(
        logging.INFO if audit_result.passed else logging.WARNING,
        "%s: %s",
        path,
        audit_result,
    )
    _, origins = load.load_validated(validated, 1, store, truncate=True)

    loaded_df = (
        store.table(table).read().join(origins.select(table.key, "row_no"), table.key)
    )
    outcome = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.isnull(table.key), "duplicate")
        .otherwise("loaded")
    )
    source_df = validated.rows.select("row_no", *metrics, "rejection.reason")
    joined_df = source_df.join(loaded_df, "row_no", "left")
    return joined_df.select(
        "row_no", *metrics, outcome.alias("outcome"), *table.columns
    )
