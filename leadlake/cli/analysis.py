"""CLI commands for reporting, ad hoc SQL, exports and lead scoring."""

from __future__ import annotations

import inspect
import json
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadlake import model, queries
from leadlake.cli.commands import (
    AS_OF_OPTION,
    EXPORTS_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    SHARD_SIZE_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    get_export_folder,
    option,
    save_or_show,
    get_store,
    flag_option,
    get_warehouse,
)
from leadlake.errors import AuditError
from leadlake.jobs import propensity, reporting
from leadlake.jobs.export import EXPORTED_TABLES, backfill_messages, export_tables
from leadlake.jobs.health import smoke_check_views, warehouse_health
from leadlake.jobs.load import build_deal_history
from leadlake.jobs.tags import build_reengagement_audience
from leadlake.operators.cleaning import mask_pii_columns
from leadlake.plans import adhoc, preload
from leadlake.plans.catalogue import REPORTS, sort_for_display
from leadlake.plans.views import VIEWS
from leadlake.sources import shards
from leadlake.sources.database import Database

COMMANDS = CommandRegistry()

_ENTITY_OPTION = option(
    "entity",
    "the table, by the name of its files",
    choices=list(model.TABLES_BY_ENTITY),
)


@COMMANDS.add(
    option(
        "name", f"one of {', '.join(REPORTS)}", choices=list(REPORTS), metavar="name"
    ),
    option(
        "parameters", "the report's own, such as limit=5 order_by=opps_won", nargs="*"
    ),
    WAREHOUSE_OPTION,
    AS_OF_OPTION,
    *RESULT_OPTIONS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Show a view or report."""
    report_fn = REPORTS[args.name]
    kwargs = _parse_report_arguments(report_fn, _parse_key_value_pairs(args.parameters))
    save_or_show(
        sort_for_display(args.name, report_fn(get_warehouse(spark, args), **kwargs)),
        args,
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    if malformed := [pair for pair in pairs if "=" not in pair]:
        raise ValueError(f"a parameter is written name=value; got {malformed[0]!r}")
    return dict(pair.split("=", 1) for pair in pairs)


def _parse_report_arguments(
    report_fn: Callable[..., DataFrame], raw_args: dict[str, str]
) -> dict[str, Any]:
    """Validate arguments against the report's signature and parse non-string values as JSON."""
    signature = inspect.signature(report_fn)
    try:
        signature.bind(None, **raw_args)
    except TypeError as error:
        accepted = ", ".join(list(signature.parameters)[1:]) or "nothing"
        raise ValueError(f"{error}; this report takes {accepted}") from error

    def parse_value(name: str, value: str) -> Any:
        parameter = signature.parameters.get(name)
        is_json = value.startswith("[") or (
            parameter and re.match("int|float|bool|Mapping", parameter.annotation)
        )
        return json.loads(value) if is_json else value

    return {name: parse_value(name, value) for name, value in raw_args.items()}


@COMMANDS.add(
    option("statement", "a Spark SQL query over the tables and views"),
    option("parameters", "values for its :name markers, as name=value", nargs="*"),
    option("--max-rows", f"the row cap, up to {adhoc.MAX_ROWS}", type=int, default=200),
    WAREHOUSE_OPTION,
    AS_OF_OPTION,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query."""
    warehouse = get_warehouse(spark, args)
    parameters = _parse_key_value_pairs(args.parameters)
    result = adhoc.execute_adhoc_sql(
        warehouse, args.statement, parameters, args.max_rows
    )
    result.show(adhoc.MAX_ROWS, truncate=False)


@COMMANDS.add(WAREHOUSE_OPTION)
def describe(spark: SparkSession, args: Namespace) -> None:
    """List the queryable tables and views with their schemas."""
    for name in adhoc.register_views(get_warehouse(spark, args)):
        columns = ", ".join(
            f"{column} {dtype}" for column, dtype in spark.table(name).dtypes
        )
        description = (
            inspect.getdoc(VIEWS[name]).splitlines()[0] if name in VIEWS else "A table."
        )
        print(f"{name}: {description}\n    {columns}")


@COMMANDS.add(
    WAREHOUSE_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    option("--only", "run just the report with this number", type=int),
    option(
        "--list-tag",
        "a tag that marks a bought list; repeatable",
        action="append",
        default=[],
    ),
    *RESULT_OPTIONS,
)
def executive(spark: SparkSession, args: Namespace) -> None:
    """Write the 20 executive reports and show each one's row count and runtime in seconds."""
    warehouse = get_warehouse(spark, args)
    save_or_show(
        reporting.write_executive_reports(
            warehouse, args.output, args.list_tag, args.only
        ),
        args,
    )


@COMMANDS.add(WAREHOUSE_OPTION, OUTPUT_OPTION, AS_OF_OPTION, *RESULT_OPTIONS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Recompute and overwrite the dashboard datasets."""
    save_or_show(
        reporting.refresh_dashboard_datasets(get_warehouse(spark, args), args.output),
        args,
    )


@COMMANDS.add(WAREHOUSE_OPTION, *RESULT_OPTIONS)
def health(spark: SparkSession, args: Namespace) -> None:
    """Check that every table and view is queryable, and show its size and freshness."""
    save_or_show(warehouse_health(get_store(spark, args).snapshot()), args)


@COMMANDS.add(WAREHOUSE_OPTION, AS_OF_OPTION, *RESULT_OPTIONS)
def smoke_check(spark: SparkSession, args: Namespace) -> None:
    """Fully evaluate every view and show its size and a sample. Fails if any view is unreadable."""
    save_or_show(smoke_check_views(get_store(spark, args).snapshot(args.as_of)), args)


@COMMANDS.add(WAREHOUSE_OPTION, EXPORTS_OPTION, OUTPUT_OPTION)
def deal_history(spark: SparkSession, args: Namespace) -> None:
    """Write each deal's change history. Expects the warehouse state before increments are merged."""
    deals = get_warehouse(spark, args).opportunities
    files = get_export_folder(spark, args).files()
    build_deal_history(deals, files, args.output)


@COMMANDS.add(
    WAREHOUSE_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    option(
        "--wanted", "tags of which a contact must have one", nargs="+", required=True
    ),
    option("--barred", "tags of which a contact must have none", nargs="+", default=[]),
    option(
        "--buckets",
        "how stale the contacts are",
        nargs="+",
        default=["Cold", "Dormant"],
    ),
    *RESULT_OPTIONS,
)
def audience(spark: SparkSession, args: Namespace) -> None:
    """Write a re-engagement campaign audience and show its size per owner."""
    criteria = (args.wanted, args.barred, args.buckets, args.as_of)
    build_reengagement_audience(get_store(spark, args), args.output, *criteria)
    save_or_show(reporting.read_report(spark, args.output, "owners"), args)


@COMMANDS.add(
    EXPORTS_OPTION,
    AS_OF_OPTION,
    option("--days", "length of the window", type=int, default=90),
    flag_option("--by-source", "split each day by lead source"),
    *RESULT_OPTIONS,
)
def preload_funnel(spark: SparkSession, args: Namespace) -> None:
    """Show the lead funnel directly from the CSV shards, before they are loaded."""
    files = get_export_folder(spark, args).files()
    funnel = preload.preload_funnel(files, args.as_of, args.days, args.by_source)
    save_or_show(funnel.orderBy(funnel.lead_date.desc_nulls_first()), args)


@COMMANDS.add(_ENTITY_OPTION, EXPORTS_OPTION, *RESULT_OPTIONS)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Preview an extract with PII columns masked."""
    table = model.TABLES_BY_ENTITY[args.entity]
    files = shards.filter_by_extract(
        get_export_folder(spark, args).files(), table.entity
    )
    save_or_show(
        mask_pii_columns(shards.parse_typed_rows(files, table).select(*table.columns)),
        args,
    )


@COMMANDS.add(
    WAREHOUSE_OPTION,
    EXPORTS_OPTION,
    SHARD_SIZE_OPTION,
    option(
        "--only",
        "one entity; repeatable",
        choices=list(model.TABLES_BY_ENTITY),
        action="append",
    ),
    flag_option("--single-files", "write one file per table"),
    flag_option("--append", "keep the earlier export"),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export tables as CSV files for a bulk loader. Fails if they do not pass the audit."""
    tables = (
        [model.TABLES_BY_ENTITY[entity] for entity in args.only]
        if args.only
        else EXPORTED_TABLES
    )
    shard_size = None if args.single_files else args.shard_size
    warehouse = get_warehouse(spark, args)
    exports = get_export_folder(spark, args)
    audit_results = export_tables(warehouse, exports, tables, shard_size, args.append)
    if failed := [entity for entity, passed in audit_results.items() if not passed]:
        raise AuditError(f"the audit failed for {', '.join(sorted(failed))}")


@COMMANDS.add(
    WAREHOUSE_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    option("--since-days", "greatest age of the last message", type=int, default=90),
    option("--min-days", "least age of the last message", type=int),
    option("--cap", "only this many of the newest conversations", type=int),
    flag_option("--extend", "add to the earlier output"),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the full message history of conversations active within a time window."""
    filters = (args.since_days, args.min_days, args.cap)
    backfill_messages(get_warehouse(spark, args), args.output, *filters, args.extend)


@COMMANDS.add(
    _ENTITY_OPTION,
    WAREHOUSE_OPTION,
    option("--url", "the database's JDBC address", required=True),
    option("--connections", "most connections at a time", type=int, default=8),
    flag_option(
        "--truncate", "replace the table's rows instead of adding unknown keys"
    ),
)
def to_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse table to a relational database."""
    table = model.TABLES_BY_ENTITY[args.entity]
    database = Database(spark, args.url, None, args.connections)
    database.write(get_warehouse(spark, args).rows(table), table, args.truncate)


@COMMANDS.add(
    WAREHOUSE_OPTION,
    AS_OF_OPTION,
    option("--model", "the folder of the saved model", required=True),
    option("--days", "score the leads of this many days", type=int, default=30),
    flag_option("--train", "first fit and save a model on the older leads"),
    *RESULT_OPTIONS,
)
def score_leads(spark: SparkSession, args: Namespace) -> None:
    """Rank recent leads by reply probability."""
    warehouse = get_warehouse(spark, args)
    if args.train:
        scores = propensity.reply_propensity(
            warehouse, args.model, warehouse.days_ago(args.days)
        )
    else:
        recent_leads = warehouse.contacts.filter(warehouse.added_within(args.days))
        scores = propensity.ReplyModel.load(spark, args.model).score(recent_leads)
    save_or_show(scores.orderBy(scores.reply_probability.desc(), "contact_id"), args)


@COMMANDS.add(
    option(
        "name", "the query", choices=list(queries.discover_queries()), metavar="name"
    ),
    option("data_dir", "a folder of <table>.parquet data"),
    *RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a snapshot without modifying it."""
    save_or_show(queries.discover_queries()[args.name](spark, args.data_dir), args)
