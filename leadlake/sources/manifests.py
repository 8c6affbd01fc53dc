"""Read, write and verify manifests, which record each extract's contents at write time.

Loaders use them to check that all shards are present and unchanged. Incremental pulls use them to
find when the previous pull started. On disk a manifest is one JSON file,
``<extract>.manifest.json``. As a DataFrame it has one entry per shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import csv_text, times
from leadlake.operators.joins import join_skewed
from leadlake.params import REFRESH_TIME, as_utc
from leadlake.session import create_local_df
from leadlake.sources import shards
from leadlake.sources.files import RAW_LOCAL_FS_OPTIONS, Folder

MANIFEST_SUFFIX = ".manifest.json"
LOOKBACK_DAYS = 2

ENTRY_SCHEMA = (
    "file_name string, extract_name string, extracted_at_utc timestamp, created_at_utc timestamp, "
    "schema_fingerprint string, shard_size int, listed_rows bigint, listed_bytes bigint, "
    "listed_sha256 string"
)
_SHARD_SCHEMA = "struct<file: string, rows: bigint, bytes: bigint, sha256: string>"
_DOCUMENT_SCHEMA = (
    "entity string, extracted_at_utc string, created_at_utc string, schema_fingerprint string, "
    f"shard_size int, shards array<{_SHARD_SCHEMA}>"
)
# Matches the three line types this module writes to a manifest: header, shard entry and footer.
_MANIFEST_LINE_PATTERN = r'\A(?:\{"entity":.*,"shards":\[|\{"file":[^{}]*\},?|\]\})\z'

# Entities that are pulled on a recurring basis.
PULLED_ENTITIES = tuple(
    table.entity
    for table in (
        model.CONTACTS,
        model.CONVERSATIONS,
        model.MESSAGES,
        model.OPPORTUNITIES,
        model.APPOINTMENTS,
    )
)


def read_manifests(spark: SparkSession, *paths: str) -> DataFrame:
    """Read manifest entries from the given files and folders, regardless of JSON formatting.

    Manifests from :func:`write_manifests` are read line by line. Others are parsed as one row each.
    """
    if not paths:
        return create_local_df(spark, [], ENTRY_SCHEMA)
    text_df = spark.read.options(**RAW_LOCAL_FS_OPTIONS).text(
        list(paths), pathGlobFilter=f"*{MANIFEST_SUFFIX}"
    )
    is_line_based = F.bool_and(F.col("value").rlike(_MANIFEST_LINE_PATTERN))
    layouts = text_df.groupBy("_metadata.file_path").agg(is_line_based).collect()
    line_paths, other_paths = (
        [unquote(path) for path, matches in layouts if matches == flag]
        for flag in (True, False)
    )
    entries = read_manifests_by_line(spark, *line_paths)
    if not other_paths:
        return entries
    reader = spark.read.schema(_DOCUMENT_SCHEMA).options(
        mode="FAILFAST", **RAW_LOCAL_FS_OPTIONS
    )
    documents = reader.json(other_paths, multiLine=True)
    return entries.unionByName(
        _select_entries(documents.withColumn("shard", F.explode("shards")))
    )


def read_manifests_by_line(spark: SparkSession, *paths: str) -> DataFrame:
    """Read entries line by line from manifests in the :func:`write_manifests` format."""
    if not paths:
        return create_local_df(spark, [], ENTRY_SCHEMA)
    text_df = spark.read.options(**RAW_LOCAL_FS_OPTIONS).text(list(paths))
    lines = text_df.select(F.col("_metadata.file_path").alias("manifest"), "value")
    is_header = F.col("value").endswith("[")
    json_options = {"mode": "FAILFAST"}
    header = F.from_json(F.concat("value", F.lit("]}")), _DOCUMENT_SCHEMA, json_options)
    headers = lines.filter(is_header).select("manifest", header.alias("head"))
    shard_lines = lines.filter(~is_header & (F.col("value") != "]}"))
    shard = F.from_json(F.rtrim("value", F.lit(",")), _SHARD_SCHEMA, json_options)
    joined_df = join_skewed(shard_lines, headers, "manifest", ["value"], "left")
    return _select_entries(joined_df.select("head.*", shard.alias("shard")))


def _select_entries(shards_df: DataFrame) -> DataFrame:
    return shards_df.select(
        F.col("shard.file").alias("file_name"),
        F.col("entity").alias("extract_name"),
        times.parse_iso_time(F.col("extracted_at_utc")).alias("extracted_at_utc"),
        times.parse_iso_time(F.col("created_at_utc")).alias("created_at_utc"),
        "schema_fingerprint",
        "shard_size",
        F.col("shard.rows").alias("listed_rows"),
        F.col("shard.bytes").alias("listed_bytes"),
        F.col("shard.sha256").alias("listed_sha256"),
    )


def header_fingerprint() -> Column:
    return F.sha2(F.array_join("header", "\n"), 256)


def shard_stats() -> dict[str, Column]:
    """Return expressions for a file's manifest statistics. Requires a ``header`` column.

    Rows are counted the way a bulk loader counts them: physical lines, excluding the header.
    """
    content = F.col("file_bytes")
    is_unterminated = F.substring(content, -1, 1) != F.lit(b"\n")
    line_count = csv_text.count_bytes(content, "\n") + is_unterminated.cast("int")
    return {
        "row_count": F.greatest(line_count - 1, F.lit(0)),
        "byte_count": F.octet_length(content).cast("long"),
        "sha256": F.sha2(content, 256),
        "header_fingerprint": header_fingerprint(),
        "header": F.col("header"),
        "modified_at_utc": F.col("modified_at_utc"),
    }


def measure_shards(files: DataFrame) -> DataFrame:
    """Return each file's name, extract name and :func:`shard_stats`.

    Pass whole files, or use :func:`~leadlake.sources.pieces.read_file_stats` if they may be large.
    """
    if shards.has_split_columns(files):
        raise ValueError(
            "a digest cannot be put together from pieces; pass the files' outlines"
        )
    stats = shard_stats()
    if "outline" in files.columns:
        for name in stats.keys() & files.schema["outline"].dataType.names:
            stats[name] = F.coalesce(F.col("outline")[name], stats[name])
    stat_cols = (expr.alias(name) for name, expr in stats.items())
    return shards.with_header(files).select(
        "file_name", shards.extract_name(), *stat_cols
    )


def with_extract_totals(stats_df: DataFrame) -> DataFrame:
    """Add the manifest's extract-level aggregates to each shard's statistics.

    ``stats_df`` is read twice, so checkpoint it first.
    """
    first_shard = F.min(F.struct("file_name", "header", "header_fingerprint"))
    totals_df = stats_df.groupBy("extract_name").agg(
        F.sum("row_count").alias("extract_rows"),
        first_shard["header"].alias("columns"),
        first_shard["header_fingerprint"].alias("schema_fingerprint"),
        first_shard["file_name"].alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.max("row_count").alias("fullest_shard"),
        F.min("modified_at_utc").alias("first_written_utc"),
    )
    return join_skewed(
        stats_df.drop("header"), totals_df, "extract_name", ["file_name"]
    )


def write_manifests(shards_df: DataFrame, path: str) -> list[str]:
    """Write one JSON manifest per extract to the new folder ``path`` and return their names.

    ``shards_df`` comes from :func:`with_extract_totals`, plus ``extracted_at_utc`` and
    ``shard_size``. Each shard becomes one line, and the first and last lines also open and close
    the document. This streams even millions of shards to disk without holding them in memory.
    """
    (
        shards_df.select("extract_name", "file_name", _manifest_line().alias("line"))
        .repartition("extract_name")
        .sortWithinPartitions("extract_name", "file_name")
        .drop("file_name")
        .write.partitionBy("extract_name")
        .option("maxRecordsPerFile", 0)
        .text(f"{path}/_parts", compression="none")
    )
    folder = Folder(shards_df.sparkSession, path)
    for part in folder.names("_parts"):
        (file,) = folder.names(f"_parts/{part}")
        folder.rename(
            f"_parts/{part}/{file}",
            part.removeprefix("extract_name=") + MANIFEST_SUFFIX,
        )
    return folder.names()


@cache
def _manifest_line() -> Column:
    header = F.struct(
        F.col("extract_name").alias("entity"),
        times.format_iso_timestamp(F.current_timestamp()).alias("created_at_utc"),
        times.format_iso_timestamp("extracted_at_utc").alias("extracted_at_utc"),
        "schema_fingerprint",
        "columns",
        F.col("extract_rows").alias("row_count_total"),
        "shard_size",
    )
    shard = F.struct(
        F.col("file_name").alias("file"),
        F.col("row_count").alias("rows"),
        F.col("byte_count").alias("bytes"),
        "sha256",
    )
    header_line = F.regexp_replace(F.to_json(header), r"\}\z", ',"shards":[\n')
    return F.concat(
        F.when(F.col("file_name") == F.col("first_file"), header_line).otherwise(""),
        F.to_json(shard),
        F.when(F.col("file_name") == F.col("last_file"), "\n]}").otherwise(","),
    )


def verify_manifests(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a ``verdict`` for every existing or listed file: its first failed check, or ``ok``.

    Duplicate file names are flagged as ``repeated``, since a loader would ingest both files.
    """
    verdict = (
        F.when(F.isnull("sha256"), "missing")
        .when(F.col("copies") > 1, "repeated")
        .when(F.isnull("listed_sha256"), "unlisted")
        .when(
            F.col("schema_fingerprint") != F.col("header_fingerprint"), "schema_differs"
        )
        .when(F.col("listed_rows") != F.col("row_count"), "rows_differ")
        .when(F.col("listed_bytes") != F.col("byte_count"), "bytes_differ")
        .when(F.col("listed_sha256") != F.col("sha256"), "digest_differs")
        .otherwise("ok")
    )
    copies = F.count("*").over(Window.partitionBy("file_name"))
    joined_df = (
        measure_shards(files)
        .withColumn("copies", copies)
        .join(entries, "file_name", "full")
    )
    return joined_df.select(
        "file_name", shards.extract_name(), verdict.alias("verdict")
    )


def compute_high_water_marks(
    entries: DataFrame,
    run_time: datetime | str | None = None,
    lookback_days: float = LOOKBACK_DAYS,
    entities: Sequence[str] = PULLED_ENTITIES,
) -> DataFrame:
    """Return the start time of each entity's latest extract, where the next pull must resume.

    An entity with no manifest falls back to ``lookback_days`` before the run.
    """
    fallback = as_utc(run_time) - timedelta(days=lookback_days)
    extracts = entries.groupBy("extract_name").agg(
        F.max("extracted_at_utc").alias("began")
    )
    extracts = extracts.select(F.substring_index("extract_name", "_inc_", 1), "began")
    placeholder_rows = [(entity, None) for entity in entities]
    return (
        create_local_df(
            entries.sparkSession, placeholder_rows, "entity string, began timestamp"
        )
        .union(extracts)
        .filter(F.col("entity").isin(*entities))
        .groupBy("entity")
        .agg(
            F.count("began").alias("manifests"),
            F.coalesce(F.max("began"), F.lit(fallback)).alias("since_utc"),
            (F.count("began") == 0).alias("is_fallback"),
        )
    )


def get_pull_start_times(
    entries: DataFrame,
    run_time: datetime | str | None = None,
    lookback_days: float = LOOKBACK_DAYS,
) -> dict[str, datetime]:
    """Collect :func:`compute_high_water_marks` into a dict keyed by entity, for job planning."""
    marks_df = compute_high_water_marks(entries, run_time, lookback_days)
    rows = marks_df.select("entity", F.unix_micros("since_utc")).take(
        len(PULLED_ENTITIES)
    )
    return {entity: times.instant_of(micros) for entity, micros in rows}


def run_verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each shard is present, listed, complete, unchanged and has the expected schema."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        f"{data_dir}/manifest_entries.parquet"
    )
    return verify_manifests(files, entries)


def run_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start time of each entity's next incremental pull."""
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        f"{data_dir}/manifest_entries.parquet"
    )
    return compute_high_water_marks(entries, REFRESH_TIME)
