"""CLI commands for warehouse maintenance and lookups that avoid full table scans."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from leadlake import model
from leadlake.cli.commands import (
    RESULT_OPTIONS,
    WAREHOUSE_OPTION,
    CommandRegistry,
    option,
    save_or_show,
    get_store,
)
from leadlake.jobs.matching import match_unlinked_conversations
from leadlake.jobs.upkeep import MAX_DAYS_PER_PERIOD, compact_warehouse
from leadlake.operators.selection import matching
from leadlake.params import as_utc
from leadlake.session import create_local_df
from leadlake.summaries.contacts import ContactIndex
from leadlake.summaries.reach import ReachBitmaps
from leadlake.summaries.threads import ThreadSummaries

COMMANDS = CommandRegistry()

_SUMMARIES = {
    "threads": ThreadSummaries,
    "reach": ReachBitmaps,
    "contacts": ContactIndex,
}
_TIMESTAMPED_ENTITIES = [
    entity for entity, table in model.TABLES_BY_ENTITY.items() if table.time
]
_LIMIT_OPTION = option("--limit", "most contacts per search text", type=int, default=10)


@COMMANDS.add(
    option(
        "entities",
        "the tables to compact",
        choices=list(model.TABLES_BY_ENTITY),
        nargs="+",
    ),
    WAREHOUSE_OPTION,
    option("--most-days", "the longest period", type=int, default=MAX_DAYS_PER_PERIOD),
    option(
        "--least-share",
        "skip periods with a smaller share changed",
        type=float,
        default=0.0,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact appends and upserts into the affected time partitions to speed up reads."""
    tables = [model.TABLES_BY_ENTITY[entity] for entity in dict.fromkeys(args.entities)]
    compact_warehouse(get_store(spark, args), tables, args.most_days, args.least_share)


@COMMANDS.add(
    option("summaries", "what to refresh", choices=_SUMMARIES, nargs="+"),
    WAREHOUSE_OPTION,
)
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh summaries, which reports then use instead of the base tables."""
    for name in args.summaries:
        _SUMMARIES[name](get_store(spark, args)).refresh()


@COMMANDS.add(
    option("entity", "the table", choices=_TIMESTAMPED_ENTITIES),
    WAREHOUSE_OPTION,
    option("--since", "the earliest time", type=as_utc),
    option("--until", "the latest time", type=as_utc),
    option(
        "--id",
        "a conversation of messages, or else a contact; repeatable",
        action="append",
    ),
    *RESULT_OPTIONS,
)
def look_up(spark: SparkSession, args: Namespace) -> None:
    """Look up rows by time range or id without a full table scan."""
    table = get_store(spark, args).table(model.TABLES_BY_ENTITY[args.entity])
    df = (
        table.window(args.since, args.until)
        if args.since or args.until
        else table.read()
    )
    save_or_show(matching(df, **{table.sorted_by or table.key: args.id}), args)


@COMMANDS.add(
    option("entity", "the table", choices=list(model.TABLES_BY_ENTITY)),
    option("keys", "the keys of the rows", nargs="+"),
    WAREHOUSE_OPTION,
    *RESULT_OPTIONS,
)
def get(spark: SparkSession, args: Namespace) -> None:
    """Look up rows by key, using bucket pruning."""
    save_or_show(
        get_store(spark, args)
        .table(model.TABLES_BY_ENTITY[args.entity])
        .get(args.keys),
        args,
    )


@COMMANDS.add(WAREHOUSE_OPTION, *RESULT_OPTIONS)
def reach(spark: SparkSession, args: Namespace) -> None:
    """Show exact distinct counts of conversations and contacts reached per day, week and month."""
    bitmaps = ReachBitmaps(get_store(spark, args))
    bitmaps.refresh()
    save_or_show(
        bitmaps.reach().orderBy("period", "period_start", "direction", ascending=False),
        args,
    )


@COMMANDS.add(
    option("texts", "parts of names, emails or phones", nargs="+"),
    WAREHOUSE_OPTION,
    _LIMIT_OPTION,
    *RESULT_OPTIONS,
)
def find_contacts(spark: SparkSession, args: Namespace) -> None:
    """Search the persisted contact index for multiple terms at once."""
    index = ContactIndex(get_store(spark, args))
    index.refresh()
    search_terms = create_local_df(
        spark, [(term,) for term in args.texts], "search_text string"
    )
    save_or_show(
        index.search(search_terms, args.limit).orderBy("search_text", "row_no"), args
    )


@COMMANDS.add(WAREHOUSE_OPTION, _LIMIT_OPTION, *RESULT_OPTIONS)
def match_conversations(spark: SparkSession, args: Namespace) -> None:
    """Write candidate contacts for unlinked conversations to <warehouse>/contact_candidates."""
    path = f"{args.warehouse}/contact_candidates"
    save_or_show(
        match_unlinked_conversations(get_store(spark, args), path, args.limit), args
    )
