"""Registry of predefined queries that run each view, report and job against a data directory.

A query is a ``run_<name>(spark, data_dir)`` function at the end of the module that implements it.
It reads ``<data_dir>/<table>.parquet`` and calls an underlying function with fixed parameters; call
that function directly to use other values. ``data_dir`` is never modified: jobs write to a new
directory under ``spark.checkpoint.dir``.

The ``sql`` directory next to the modules holds equivalent DuckDB SQL for many of the queries.
The tests compare the Spark and DuckDB results.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

from leadlake.params import REPORT_TIME

PACKAGES = ("plans", "sources", "operators", "jobs", "streaming")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = (
        import_module(f"leadlake.{package}.{module.name}")
        for package in PACKAGES
        for module in pkgutil.iter_modules(
            import_module(f"leadlake.{package}").__path__
        )
    )
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }


def _find_sql_file(name: str) -> Traversable | None:
    paths = (
        files("leadlake").joinpath(package, "sql", f"{name}.sql")
        for package in PACKAGES
    )
    return next((path for path in paths if path.is_file()), None)


def has_duckdb_sql(name: str) -> bool:
    return _find_sql_file(name) is not None


def load_duckdb_sql(name: str) -> str:
    """Load and render a query's SQL. The DuckDB connection's time zone must be UTC.

    In the template, ``$now`` expands to the report time and any other ``$name`` to that SQL file.
    """
    if (file := _find_sql_file(name)) is None:
        raise FileNotFoundError(f"there is no SQL for {name}")
    template = Template(file.read_text(encoding="utf-8").strip())
    includes = {
        key: load_duckdb_sql(key) for key in template.get_identifiers() if key != "now"
    }
    return template.substitute(includes, now=f"(TIMESTAMPTZ '{REPORT_TIME}')")
