"""Command-line interface: ``python -m leadlake <command> --help``.

Commands exit with 0 on success, 1 if a job or check fails, and 2 on an invalid argument.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadlake.cli import analysis, intake, upkeep
from leadlake.errors import JobError
from leadlake.session import build_session, temporary_stages

log = logging.getLogger("leadlake")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlake",
        description="CRM extraction, loading and sales reporting on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*intake.COMMANDS, *upkeep.COMMANDS, *analysis.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_stages(spark):
            args.run(spark, args)
    except (JobError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    except ValueError as error:
        log.error("%s", error)
        return 2
    return 0
