"""Read raw API responses from the landing zone and parse their records.

A page is one response. ``page_id`` increases in arrival order, and ``extracted_at_utc`` identifies
the pull that the page belongs to. The location, conversation and contact are request parameters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import json_values, text, times
from leadlake.functions.binding import let
from leadlake.sources.landed import (
    create_file_stream_reader,
    read_landed,
    stream_landed,
)

PAGE_SCHEMA = (
    "page_id bigint, entity string, extracted_at_utc timestamp, location_id string, "
    "conversation_id string, contact_id string, payload string"
)

_JSON_FILE_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages that were landed as Parquet rows."""
    return read_landed(spark, path, PAGE_SCHEMA, spread_by="page_id")


def stream_pages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_landed(spark, path, PAGE_SCHEMA, files_per_batch, spread_by="page_id")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages landed as one JSON file each, with the request parameters encoded in the path::

        entity=messages/pull=20240201T060000Z/location=L/conversation=C/contact=K/1017.json

    The file name is the ``page_id``. Only message pages have a conversation and a contact.
    """
    return _pages_from_files(
        spark.read.options(**_JSON_FILE_OPTIONS).text(folder, wholetext=True)
    )


def stream_page_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_page_files`. Files must land atomically, e.g. by rename."""
    reader = create_file_stream_reader(spark, files_per_batch).options(
        **_JSON_FILE_OPTIONS
    )
    return _pages_from_files(reader.text(folder, wholetext=True))


def _pages_from_files(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")

    def get_path_value(name: str) -> Column:
        return text.null_if_empty(F.regexp_extract(path, f"/{name}=([^/]*)/", 1))

    return files.select(
        F.substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("page_id"),
        get_path_value("entity").alias("entity"),
        F.to_timestamp(get_path_value("pull"), "yyyyMMdd'T'HHmmssX").alias(
            "extracted_at_utc"
        ),
        get_path_value("location").alias("location_id"),
        get_path_value("conversation").alias("conversation_id"),
        get_path_value("contact").alias("contact_id"),
        F.col("value").alias("payload"),
    )


def get_pending_pull_times(pending_pages: DataFrame) -> list[datetime]:
    """Return the distinct pull times of unprocessed pages, oldest first, to plan one step each."""
    pulls = pending_pages.select(F.unix_micros("extracted_at_utc")).distinct().collect()
    return sorted(times.instant_of(micros) for (micros,) in pulls)


def latest_pull(pages: DataFrame, entity: str) -> datetime | None:
    """Return the entity's most recent pull time, or ``None`` if it has no pages."""
    entity_pages = pages.filter(F.col("entity") == entity)
    (micros,) = entity_pages.agg(F.unix_micros(F.max("extracted_at_utc"))).first()
    return None if micros is None else times.instant_of(micros)


def _opened(json: Column, page_type: str) -> Column:
    """Parse ``json`` into a single-element array of ``page_type``, or null if it is malformed.

    Spark stops parsing after the first complete value and would ignore trailing garbage.
    A sentinel field appended to the payload is only reached if there is none.
    """
    wrapped = F.concat(F.lit('{"pages":['), json, F.lit('],"whole":true}'))
    parsed = F.from_json(
        wrapped, f"pages array<{page_type}>, whole boolean", _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda doc: F.when(doc["whole"] & (F.size(doc["pages"]) == 1), doc["pages"]),
    )


def _parse_page_items(json: Column, entity: str) -> Column:
    """Parse a page's record array into JSON values. Returns null if the page is unreadable."""

    def parse_entity_field(value_type: str) -> Column:
        return F.get(_opened(json, f"struct<`{entity}`: {value_type}>"), 0)[entity]

    items = parse_entity_field("array<string>")
    if entity == "messages":
        return F.coalesce(
            parse_entity_field("struct<messages: array<string>>")["messages"], items
        )
    return items


def explode_page_records(pages: DataFrame, entity: str) -> DataFrame:
    """Explode the entity's readable pages to one row per ``record``, with a 0-based ``record_no``.

    Each record is a JSON value as defined in :mod:`leadlake.functions.json_values`.
    """
    items = let(
        json_values.add_type_markers("payload"),
        lambda json: _parse_page_items(json, entity),
    )
    return (
        pages.filter(F.col("entity") == entity)
        .select("*", F.posexplode(items).alias("record_no", "record"))
        .drop("payload")
        .filter(json_values.is_object(F.col("record")))
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Report each page's parse status, record counts, and first and last record IDs.

    ``page_state`` is ``no_payload``, ``bad_json``, ``no_array``, ``empty`` or ``ok``. Extracts
    silently skip unreadable pages, so use this report to find them.
    """

    def parse_items(json: Column) -> Column:
        # Parse the payload as a map so it can be indexed by each row's entity.
        members = F.get(_opened(json, "map<string, string>"), 0)
        entity_items = json_values.items(F.try_element_at(members, F.col("entity")))
        is_messages = F.col("entity") == "messages"
        return F.when(is_messages, _parse_page_items(json, "messages")).otherwise(
            entity_items
        )

    def extract_clean_id(record: Column) -> Column:
        id_text = let(json_values.get_member(record, "id"), json_values.flat_text)
        return let(id_text, text.id_characters)

    def count_elements(array: Column | str) -> Column:
        return F.zeroifnull(F.array_size(array)).cast("long")

    items = let(json_values.add_type_markers("payload"), parse_items)
    ids = F.transform(F.filter(items, json_values.is_object), extract_clean_id)
    state = (
        F.when(F.array_size("ids") > 0, "ok")
        .when(F.isnotnull("ids"), "empty")
        .when(F.isnull("payload"), "no_payload")
        .when(F.isnull(_opened(F.col("payload"), "string")), "bad_json")
        .otherwise("no_array")
    )
    return pages.withColumn("ids", ids).select(
        "page_id",
        "entity",
        state.alias("page_state"),
        count_elements("ids").alias("record_count"),
        (count_elements("ids") - count_elements(F.array_compact("ids"))).alias(
            "records_without_id"
        ),
        F.get("ids", 0).alias("first_id"),
        F.try_element_at("ids", F.lit(-1)).alias("last_id"),
    )


def run_validate_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed pages are unreadable, empty, or contain records without an ID."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    return validate_pages(pages)
