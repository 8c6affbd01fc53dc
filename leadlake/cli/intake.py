"""CLI commands for ingestion: extract, audit, load, refresh and stream."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.cli.commands import (
    AS_OF_OPTION,
    EXPORTS_OPTION,
    OUTPUT_OPTION,
    PAGES_OPTIONS,
    RESULT_OPTIONS,
    SHARD_SIZE_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    get_export_folder,
    option,
    read_input_pages,
    save_or_show,
    get_store,
    flag_option,
    get_warehouse,
)
from leadlake.errors import JobError
from leadlake.jobs import catalogues, contacts, increments, quality, single_file, tags
from leadlake.jobs import extract as extracting
from leadlake.jobs import load as loading
from leadlake.jobs.refresh import daily_refresh
from leadlake.jobs.repair import repair_shards
from leadlake.operators.audit import require_audit_passed
from leadlake.params import as_utc
from leadlake.session import checkpoint
from leadlake.sources import entities, manifests, pages, pieces, shards
from leadlake.sources.landed import stream_landed
from leadlake.streaming import ingest, messages
from leadlake.streaming.ingest import IncrementUpserter, await_all

COMMANDS = CommandRegistry()

_SHARDED_ENTITIES = {entity.name: entity for entity in ingest.STREAMED_ENTITIES}
_SINGLE_FILE_ENTITIES = {
    "users": entities.USERS,
    "custom-fields": entities.CUSTOM_FIELDS,
}
_EXTRACTS = [*_SHARDED_ENTITIES, "appointments", "boards", *_SINGLE_FILE_ENTITIES]
_REFRESHABLE_ENTITIES = {
    **_SHARDED_ENTITIES,
    "appointments": entities.APPOINTMENTS,
    **_SINGLE_FILE_ENTITIES,
}
_STREAMS = ["pages", "upserts", "messages", "volume", "replies"]
_LOOKBACK_OPTION = option(
    "--lookback-days", "days to look back", type=float, default=manifests.LOOKBACK_DAYS
)


@COMMANDS.add(*PAGES_OPTIONS, *RESULT_OPTIONS)
def validate_pages(spark: SparkSession, args: Namespace) -> None:
    """List raw API pages that are unreadable, empty or contain records without an id."""
    results = pages.validate_pages(read_input_pages(spark, args))
    save_or_show(
        results.filter(
            (F.col("page_state") != "ok") | (F.col("records_without_id") > 0)
        ),
        args,
    )


@COMMANDS.add(
    option("entity", "what to extract", choices=_EXTRACTS),
    *PAGES_OPTIONS,
    EXPORTS_OPTION,
    SHARD_SIZE_OPTION,
    flag_option("--fresh", "start over instead of resuming"),
    flag_option("--extend", "add newer pages to a finished extract"),
    flag_option("--keep-cents", "do not cut money to whole units"),
    option("--days", "appointments: length of the window", type=int, default=90),
    option(
        "--calendar", "appointments: only this calendar; repeatable", action="append"
    ),
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract an entity from raw API pages into audited CSV shards with a manifest."""
    raw_pages = read_input_pages(spark, args)
    exports = get_export_folder(spark, args)
    options = {
        "shard_size": args.shard_size,
        "fresh": args.fresh,
        "extend": args.extend,
    }
    if args.entity == "boards":
        extracting.extract_boards_and_stages(raw_pages, exports)
    elif args.entity == "appointments":
        extracting.extract_appointments(
            raw_pages, exports, args.days, args.calendar, **options
        )
    elif args.entity in _SINGLE_FILE_ENTITIES:
        extracting.extract_dimension(
            raw_pages, _SINGLE_FILE_ENTITIES[args.entity], exports
        )
    else:
        entity = _SHARDED_ENTITIES[args.entity].with_options(keep_cents=args.keep_cents)
        extracting.extract_entity(raw_pages, entity, exports, **options)


@COMMANDS.add(
    *PAGES_OPTIONS,
    EXPORTS_OPTION,
    SHARD_SIZE_OPTION,
    AS_OF_OPTION,
    _LOOKBACK_OPTION,
    option("--since", "start here instead of at the last manifest", type=as_utc),
)
def extract_increments(spark: SparkSession, args: Namespace) -> None:
    """Incrementally extract the conversations and deals changed since the last manifest."""
    exports = get_export_folder(spark, args)
    start_times = manifests.get_pull_start_times(
        exports.manifest_entries(), args.as_of, args.lookback_days
    )
    since = {
        entity: args.since or start_time for entity, start_time in start_times.items()
    }
    increments.extract_increments(
        read_input_pages(spark, args), exports, since, args.shard_size
    )


@COMMANDS.add(
    option("entity", "what to extract", choices=_REFRESHABLE_ENTITIES),
    *PAGES_OPTIONS,
    EXPORTS_OPTION,
    SHARD_SIZE_OPTION,
)
def refresh_export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a full extract with shards at the export folder's root, for an external loader."""
    raw_pages = read_input_pages(spark, args)
    exports = get_export_folder(spark, args)
    extracting.refresh_export_folder(
        raw_pages, _REFRESHABLE_ENTITIES[args.entity], exports, args.shard_size
    )


@COMMANDS.add(*PAGES_OPTIONS, EXPORTS_OPTION, WAREHOUSE_OPTION, *RESULT_OPTIONS)
def resolve_users(spark: SparkSession, args: Namespace) -> None:
    """Extract the users who own contacts or deals, and list any unresolved owners."""
    owners = extracting.resolve_referenced_users(
        get_warehouse(spark, args),
        read_input_pages(spark, args),
        get_export_folder(spark, args),
    )
    save_or_show(owners.filter(~F.col("found")), args)


@COMMANDS.add(
    option("files", "files to audit instead of the whole export folder", nargs="*"),
    EXPORTS_OPTION,
    flag_option("--strict", "also fail on empty keys and on encoding faults"),
    *RESULT_OPTIONS,
)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit CSV shards and write findings to <exports>/_audit. Fails on any issue or no files."""
    exports = get_export_folder(spark, args)
    splits = (
        pieces.read_file_splits(spark, *args.files) if args.files else exports.pieces()
    )
    audit_results = quality.audit_files(splits, f"{args.exports}/_audit", args.strict)
    if audit_results.isEmpty():
        raise JobError("there are no files to audit")
    save_or_show(audit_results.orderBy("extract_name"), args)
    require_audit_passed(audit_results)


@COMMANDS.add(EXPORTS_OPTION, OUTPUT_OPTION, *RESULT_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Write repaired shards that pass the audit to a new folder, and count rows by outcome."""
    exports = get_export_folder(spark, args)
    row_outcomes = repair_shards(
        exports.pieces(), args.output, exports.manifest_entries()
    )
    save_or_show(row_outcomes.groupBy("outcome").count(), args)


@COMMANDS.add(EXPORTS_OPTION, *RESULT_OPTIONS)
def build_manifests(spark: SparkSession, args: Namespace) -> None:
    """Write missing manifests for interrupted extracts."""
    exports = get_export_folder(spark, args)
    save_or_show(
        quality.build_manifests(
            exports.outlines(), exports.manifest_entries(), exports
        ),
        args,
    )


@COMMANDS.add(EXPORTS_OPTION, *RESULT_OPTIONS)
def verify_manifests(spark: SparkSession, args: Namespace) -> None:
    """List the shards that differ from their manifests. Fails if there are any."""
    exports = get_export_folder(spark, args)
    results = manifests.verify_manifests(exports.outlines(), exports.manifest_entries())
    mismatches = checkpoint(results.filter(F.col("verdict") != "ok"))
    save_or_show(mismatches, args)
    if count := mismatches.count():
        raise JobError(f"{count} shards do not match a manifest")


@COMMANDS.add(EXPORTS_OPTION, AS_OF_OPTION, _LOOKBACK_OPTION, *RESULT_OPTIONS)
def high_water_marks(spark: SparkSession, args: Namespace) -> None:
    """Show each entity's high-water mark for the next incremental pull."""
    entries = get_export_folder(spark, args).manifest_entries()
    save_or_show(
        manifests.compute_high_water_marks(entries, args.as_of, args.lookback_days),
        args,
    )


@COMMANDS.add(
    EXPORTS_OPTION,
    WAREHOUSE_OPTION,
    option("--only", "load just this entity", choices=list(model.TABLES_BY_ENTITY)),
    flag_option("--truncate", "replace the tables instead of adding unknown keys"),
    *RESULT_OPTIONS,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the full extracts into the warehouse, and reconcile the row counts."""
    tables = (
        [model.TABLES_BY_ENTITY[args.only]]
        if args.only
        else list(model.TABLES_BY_ENTITY.values())
    )
    splits = get_export_folder(spark, args).pieces()
    save_or_show(
        loading.load_warehouse(splits, get_store(spark, args), tables, args.truncate),
        args,
    )


@COMMANDS.add(EXPORTS_OPTION, WAREHOUSE_OPTION, *RESULT_OPTIONS)
def rejected_rows(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the CSV rows that a load would reject, and list all quarantined rows."""
    rejected = loading.rejected_rows(
        get_export_folder(spark, args).pieces(), get_store(spark, args)
    )
    save_or_show(rejected.orderBy("file_name", "row_no"), args)


@COMMANDS.add(
    option("entity", "the table to replace", choices=list(model.TABLES_BY_ENTITY)),
    option("file", "a CSV file of any size"),
    WAREHOUSE_OPTION,
    *RESULT_OPTIONS,
)
def load_file(spark: SparkSession, args: Namespace) -> None:
    """Audit a CSV file, overwrite a table with its contents, and count rows by outcome."""
    row_outcomes = single_file.load_file(
        args.file, model.TABLES_BY_ENTITY[args.entity], get_store(spark, args)
    )
    save_or_show(row_outcomes.groupBy("outcome").count(), args)


@COMMANDS.add(*PAGES_OPTIONS, WAREHOUSE_OPTION)
def build_field_values(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of custom field values per contact."""
    catalogues.build_custom_field_values(
        read_input_pages(spark, args), get_store(spark, args)
    )


@COMMANDS.add(*PAGES_OPTIONS, WAREHOUSE_OPTION)
def load_pages(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the five large tables directly from raw API pages, bypassing CSV."""
    loading.load_pages(read_input_pages(spark, args), get_store(spark, args))


@COMMANDS.add(
    option("entity", "the table to merge into", choices=list(model.TABLES_BY_ENTITY)),
    EXPORTS_OPTION,
    WAREHOUSE_OPTION,
    option("--increment", "the increment's name; by default the newest"),
    option("--run-started", "pass over increments older than this", type=as_utc),
)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an incremental extract into its target table."""
    splits = get_export_folder(spark, args).pieces()
    table = model.TABLES_BY_ENTITY[args.entity]
    increment = args.increment or loading.find_latest_increment(
        splits, table, args.run_started
    )
    loading.upsert_increment(splits, table, get_store(spark, args), increment)


@COMMANDS.add(
    option("--feed", "the message feed, as Parquet data", required=True),
    WAREHOUSE_OPTION,
)
def append_messages(spark: SparkSession, args: Namespace) -> None:
    """Append messages from the feed that are not already in the warehouse."""
    feed = spark.read.schema(model.FEED_SCHEMA).parquet(args.feed)
    loading.append_new_messages(feed, get_store(spark, args))


@COMMANDS.add(
    *PAGES_OPTIONS,
    EXPORTS_OPTION,
    WAREHOUSE_OPTION,
    AS_OF_OPTION,
    _LOOKBACK_OPTION,
    flag_option("--skip-messages", "leave the messages for a later run"),
    flag_option("--dry-run", "show the plan and change nothing"),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh conversations, deals and messages from raw API pages."""
    daily_refresh(
        read_input_pages(spark, args),
        get_export_folder(spark, args).manifest_entries(),
        get_store(spark, args),
        args.as_of,
        args.lookback_days,
        args.skip_messages,
        args.dry_run,
    )


@COMMANDS.add(*PAGES_OPTIONS, WAREHOUSE_OPTION, *RESULT_OPTIONS)
def refresh_contacts(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly pulled contacts and refresh their tags and search index."""
    merge_result = contacts.refresh_contacts(
        read_input_pages(spark, args), get_store(spark, args)
    )
    save_or_show(merge_result.rows.groupBy("outcome").count(), args)


@COMMANDS.add(WAREHOUSE_OPTION, EXPORTS_OPTION, AS_OF_OPTION)
def build_tags(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the contact-tag bridge table and export the tag catalogue."""
    tags.build_contact_tags(get_store(spark, args))
    tags.build_tag_taxonomy(get_warehouse(spark, args), get_export_folder(spark, args))


@COMMANDS.add(
    option("job", "what to keep current", choices=_STREAMS),
    option(
        "--source",
        "the Parquet folder where pages, shards or messages land",
        required=True,
    ),
    WAREHOUSE_OPTION,
    flag_option("--json-files", "pages: the source is a folder of JSON files instead"),
    option(
        "--entity",
        "upserts: the table",
        choices=list(model.TABLES_BY_ENTITY),
        default="Opportunities",
    ),
    option("--every", "keep running at this interval, such as '5 minutes'"),
    option("--files-per-batch", "most landed files in one batch", type=int),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    store = get_store(spark, args)
    stream_dir = f"{args.warehouse}/streams/{args.job}"
    source_args = (spark, args.source, args.files_per_batch)
    if args.job == "pages":
        raw_pages = (
            pages.stream_page_files if args.json_files else pages.stream_pages
        )(*source_args)
        await_all(*ingest.ingest_pages(raw_pages, stream_dir, every=args.every))
    elif args.job == "upserts":
        upserter = IncrementUpserter(store, model.TABLES_BY_ENTITY[args.entity])
        await_all(upserter.start(shards.stream_shard_table(*source_args), args.every))
    else:
        feed = stream_landed(
            spark, args.source, model.FEED_SCHEMA, args.files_per_batch
        )
        if args.job == "messages":
            await_all(messages.append_messages(feed, store, args.every))
        elif args.job == "volume":
            await_all(messages.HourlyVolume(spark, stream_dir).start(feed, args.every))
        else:
            await_all(*messages.ReplyState(spark, stream_dir).start(feed, args.every))
