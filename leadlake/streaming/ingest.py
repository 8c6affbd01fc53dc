"""Streaming ingestion: append landed pages to typed tables and upsert CSV increments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from leadlake import model
from leadlake.errors import JobError
from leadlake.jobs.screening import validate_shards
from leadlake.model import Table
from leadlake.operators import audit, merge
from leadlake.operators.joins import join_skewed
from leadlake.session import new_scratch_path, stage, temporary_stages
from leadlake.sources import entities, shards
from leadlake.sources.entities import Entity
from leadlake.sources.pages import stream_pages
from leadlake.sources.tables import StoredTable
from leadlake.warehouse import WarehouseStore

log = logging.getLogger(__name__)

STREAMED_ENTITIES = (
    entities.CONTACTS,
    entities.CONVERSATIONS,
    entities.MESSAGES,
    entities.OPPORTUNITIES,
)
INCREMENT_NAME_FIELD = StructField("increment_name", StringType())
AUDIT_RESULT_SCHEMA = (
    "extract_name string, files bigint, data_rows bigint, wrong_width_rows bigint, "
    "field_issues bigint, total_issues bigint, passed boolean"
)


def ingest_pages(
    pages: DataFrame,
    folder: str,
    target_entities: Sequence[Entity] = STREAMED_ENTITIES,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each record in a stream of pages to its entity's table, exactly once.

    Cleaning is stateless and needs no shuffle, and Spark's file sink logs the committed files.
    """
    return [
        entity.records(pages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoints/{entity.name}")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(f"{folder}/{entity.name}")
        for entity in target_entities
    ]


def read_ingested(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read the records that :func:`ingest_pages` has written so far for ``entity``."""
    lineage_fields = StructType.fromDDL("page_id bigint, record_no int")
    schema = StructType([*lineage_fields, *entity.table.schema])
    return spark.read.schema(schema).parquet(f"{folder}/{entity.name}")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class IncrementUpserter:
    """Upserts a table's increments in name order, skipping any increment that fails the audit.

    Increments must arrive oldest first, each with all its files in one micro-batch. Otherwise the
    stream fails rather than let older rows overwrite newer ones. The table gets an extra column,
    ``increment_name``, identifying the increment that last wrote each row.
    """

    def __init__(self, store: WarehouseStore, table: Table):
        self.store = store
        self.table = table
        self.current = store.table(table, INCREMENT_NAME_FIELD)
        audit_path = f"{store.path}/audits/{table.name}"
        self.verdicts = StoredTable(store.spark, audit_path, AUDIT_RESULT_SCHEMA)

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
            with temporary_stages(batch.sparkSession):
                self.apply(batch)

        return (
            shards.filter_increments(files, self.table)
            .writeStream.foreachBatch(upsert_batch)
            .option("checkpointLocation", f"{self.current.path}/_checkpoint")
            .trigger(processingTime=every, availableNow=None if every else True)
            .start()
        )

    def apply(self, files: DataFrame) -> None:
        """Audit and upsert one micro-batch, which may contain any number of increments."""
        audit_results = stage(audit.gate(audit.file_findings(files)))
        self._record(audit_results.rows)
        (n_failed,) = audit_results.measure(F.count_if(~F.col("passed")))
        if n_failed:
            log.warning(
                "%d increments failed the audit: see %s", n_failed, self.verdicts.path
            )

        with_extract = files.select("*", shards.extract_name())
        audited_files = join_skewed(
            with_extract, audit_results, "extract_name", ["file_name"]
        )
        validated = validate_shards(audited_files.filter(F.col("passed")), self.table)
        validated.set_aside(self.store)

        key = self.table.key
        rows = validated.accepted.withColumn("increment_name", shards.extract_name())
        deduplicated = merge.first_per_key(
            rows, [key, "increment_name"], shards.FILE_ORDER
        )
        self.current.upsert(
            merge.last_per_key(deduplicated, key, ["increment_name"]), key
        )
        self.current.retire()
        self.verdicts.retire()

    def _record(self, audit_results: DataFrame) -> None:
        """Append a micro-batch's new audit results. A replayed batch adds none."""
        stored_results = self.verdicts.read(missing_ok=True)
        new_results = audit_results.subtract(stored_results)
        latest_extract = stored_results.agg(F.max("extract_name")).scalar()
        if late_result := new_results.filter(
            F.col("extract_name") <= latest_extract
        ).first():
            raise JobError(
                f"files of {late_result.extract_name} arrived after their turn"
            )
        self.verdicts.append(new_results)


def run_stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into one table per entity and return their union on the common columns."""
    folder = new_scratch_path(spark, "ingest")
    pages = stream_pages(spark, f"{data_dir}/api_pages.parquet")
    await_all(*ingest_pages(pages, folder))
    tables = (
        read_ingested(spark, folder, entity).select(
            "page_id",
            "record_no",
            F.lit(entity.name).alias("entity"),
            F.col(entity.table.key).alias("row_id"),
            "location_id",
            "contact_id",
            "date_added_utc",
            "extracted_at_utc",
        )
        for entity in STREAMED_ENTITIES
    )
    return reduce(DataFrame.unionByName, tables)


def run_stream_upsert_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the opportunity increments that pass the audit and return the updated table."""
    files = shards.stream_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    upserter = IncrementUpserter(store, model.OPPORTUNITIES)
    upserter.start(files).awaitTermination()
    return upserter.current.read()
