"""Command registration and shared CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadlake.params import as_utc
from leadlake.sources import pages, shards
from leadlake.sources.exports import ExportFolder
from leadlake.summaries import load_warehouse_with_summaries
from leadlake.warehouse import Warehouse, WarehouseStore

Option = tuple[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], None]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def flag_option(name: str, help_text: str) -> Option:
    return option(name, help_text, action="store_true")


@dataclass(frozen=True)
class Command:
    """A subcommand named after its handler function, whose docstring is used as the help text."""

    run: Action
    options: Sequence[Option]

    def add_to(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option_name, kwargs in self.options:
            parser.add_argument(option_name, **kwargs)
        parser.set_defaults(run=self.run)


class CommandRegistry(list[Command]):
    def add(self, *options: Option) -> Callable[[Action], Action]:
        def register(handler: Action) -> Action:
            self.append(Command(handler, options))
            return handler

        return register


PAGES_OPTIONS = (
    option("--pages", "landed API pages, as Parquet data", required=True),
    flag_option("--json-files", "the pages are a folder of JSON files instead"),
)
EXPORTS_OPTION = option("--exports", "the export folder", required=True)
WAREHOUSE_OPTION = option("--warehouse", "the warehouse folder", required=True)
OUTPUT_OPTION = option("--output", "the folder to write to", required=True)
AS_OF_OPTION = option(
    "--as-of", "the time to take as now; UTC unless it has a zone", type=as_utc
)
SHARD_SIZE_OPTION = option(
    "--shard-size", "most rows in a file", type=int, default=shards.SHARD_SIZE
)
RESULT_OPTIONS = (
    option("--show", "rows to print", type=int, default=50),
    option("--save", "write the whole result to this new Parquet folder instead"),
)


def read_input_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return (pages.read_page_files if args.json_files else pages.read_pages)(
        spark, args.pages
    )


def get_export_folder(spark: SparkSession, args: Namespace) -> ExportFolder:
    return ExportFolder(spark, args.exports)


def get_store(spark: SparkSession, args: Namespace) -> WarehouseStore:
    return WarehouseStore(spark, args.warehouse)


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return load_warehouse_with_summaries(
        get_store(spark, args), getattr(args, "as_of", None)
    )


def save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)
