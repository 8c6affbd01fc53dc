"""Load the custom-field and tag catalogues, and build the contacts' custom-field values table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import json_values
from leadlake.jobs.extract import extract_dimension
from leadlake.jobs.load import load_table
from leadlake.jobs.tags import build_tag_taxonomy
from leadlake.model import Table
from leadlake.operators.joins import join_skewed
from leadlake.operators.merge import first_per_key
from leadlake.params import REPORT_TIME
from leadlake.plans.lookups import search_custom_fields
from leadlake.session import (
    map_concurrently,
    new_scratch_path,
    stage,
    execute_concurrently,
)
from leadlake.sources import entities
from leadlake.sources.entities import ARRIVAL_ORDER, JsonRecord
from leadlake.sources.exports import ExportFolder
from leadlake.sources.pages import explode_page_records, read_pages
from leadlake.warehouse import Warehouse, WarehouseStore

log = logging.getLogger(__name__)

CATALOGUES = (model.CUSTOM_FIELDS, model.TAGS)


def load_catalogues(
    files_df: DataFrame, store: WarehouseStore, truncate: bool = False
) -> DataFrame:
    """Load the custom fields and tags from CSV files and register both tables as temp views.

    Returns the union of both tables. Unless ``truncate`` is set, existing keys are skipped.
    """

    def load_catalogue(table: Table) -> DataFrame:
        load_table(files_df, table, store, truncate)
        table_df = store.table(table).read()
        table_df.createOrReplaceTempView(table.name)
        renames = {
            table.key: "row_id",
            "field_name": "display_name",
            "tag_name": "display_name",
        }
        renamed_df = table_df.withColumnsRenamed(renames).drop(
            *(field.name for field in model.LINEAGE_FIELDS)
        )
        table_name_col = F.lit(table.name.removeprefix("crm_")).alias("table_name")
        return renamed_df.select(
            table_name_col,
            "row_id",
            "display_name",
            *renamed_df.drop(*renames.values()).columns,
        )

    fields_df, tags_df = map_concurrently(store.spark, load_catalogue, CATALOGUES)
    return fields_df.unionByName(tags_df, allowMissingColumns=True)


def field_definitions(pages: DataFrame) -> DataFrame:
    """Return the field definitions a load would store: the first record with a location per ID."""
    table = model.CUSTOM_FIELDS
    records_df = entities.CUSTOM_FIELDS.records(pages)
    # Stage first to prevent predicate pushdown, which would evaluate the cleaning logic twice.
    valid_df = stage(records_df).rows.dropna(subset=[table.key, "location_id"])
    return first_per_key(valid_df, table.key, ARRIVAL_ORDER).select(*table.columns)


def build_custom_field_values(pages: DataFrame, store: WarehouseStore) -> DataFrame:
    """Overwrite and return the table of each contact's current custom-field values.

    Uses each contact's first record in its latest pull, and the first value per field in that
    record. Values with no matching field definition are kept.
    """
    table = model.CUSTOM_FIELD_VALUES
    contact = JsonRecord()
    item = JsonRecord("item")
    column_map = {
        "contact_id": contact["id"],
        "items": json_values.items(contact["customFields"]),
    }
    records_df = contact.clean(
        explode_page_records(pages, entities.CONTACTS.name), table, column_map
    )
    latest_pull_first = [-F.unix_micros("extracted_at_utc"), *ARRIVAL_ORDER]
    contacts_df = stage(
        records_df.select(*column_map, "extracted_at_utc", *ARRIVAL_ORDER)
    ).rows
    latest_df = first_per_key(
        contacts_df.dropna(subset="contact_id"), "contact_id", latest_pull_first
    )

    items_df = latest_df.select(
        "*", F.posexplode("items").alias("item_no", "item")
    ).drop("items")
    column_map = {"custom_field_id": item["id"], "field_value": item["value"]}
    cleaned_df = item.clean(
        items_df.filter(json_values.is_object(F.col("item"))), table, column_map
    )
    key_cols = ["contact_id", "custom_field_id"]
    values_df = cleaned_df.select(
        *key_cols, "field_value", "extracted_at_utc", "item_no"
    )
    deduplicated = stage(first_per_key(values_df, key_cols, ["item_no"]))

    definition_cols = [
        "field_key",
        "field_name",
        "data_type",
        F.lit(True).alias("is_defined"),
    ]
    definitions = stage(
        field_definitions(pages).select("custom_field_id", *definition_cols)
    )
    valid_df = deduplicated.rows.dropna(subset="custom_field_id")
    enriched_df = join_skewed(
        valid_df, definitions, "custom_field_id", ["contact_id"], "left"
    )
    output_df = entities.with_lineage(enriched_df, table).fillna(False, "is_defined")
    written = store.derived(table).replace(output_df)
    log.info("%s: %d rows", table.name, written.count)
    return written.rows


def run_load_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the custom fields and tags to CSV, load both, and return the stored rows."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    execute_concurrently(
        spark,
        lambda: extract_dimension(pages, entities.CUSTOM_FIELDS, exports),
        lambda: build_tag_taxonomy(
            Warehouse.open(spark, data_dir, REPORT_TIME), exports
        ),
    )
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"))
    return load_catalogues(exports.pieces(), store)


def run_build_custom_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each contact's current custom-field values, with their field names."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"))
    return build_custom_field_values(pages, store).drop(
        "source_system", "source_system_id"
    )


def run_search_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the custom fields that one location has defined for contacts."""
    definitions_df = field_definitions(
        read_pages(spark, f"{data_dir}/api_pages.parquet")
    )
    warehouse = Warehouse.open(spark, data_dir).narrowed(
        model.CUSTOM_FIELDS, definitions_df
    )
    return search_custom_fields(warehouse, "VNNWD0nzopK", "contact")
