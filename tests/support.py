"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlake import Warehouse, model
from leadlake.model import Kind, Table
from leadlake.params import as_utc
from leadlake.session import create_local_df
from leadlake.sources.pages import PAGE_SCHEMA
from leadlake.sources.shards import FILE_SCHEMA

NOW = datetime(2024, 1, 31, 6, 30, tzinfo=UTC)
PULL_TIMES = [datetime(2024, 2, day, 6, tzinfo=UTC) for day in (1, 2, 3)]

at = as_utc


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    schema = _to_struct_type(schema)
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_rows(path: Path, schema: StructType | str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(_to_struct_type(schema))), path
    )


def read_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def run_sql(folder: Path, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in folder.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def fill_required_fields(table: Table, rows: Iterable[dict]) -> list[dict]:
    """Add a generated key and defaults for required fields where a row omits them."""
    required = {
        f.name: NOW if f.kind is Kind.TIME else "x" for f in table.fields if f.required
    }
    defaults = dict.fromkeys(table.columns) | required
    return [
        defaults | {table.key: f"auto{number}"} | row for number, row in enumerate(rows)
    ]


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, table.schema, fill_required_fields(table, rows))


def make_warehouse(spark: SparkSession, **rows_by_table: list[dict]) -> Warehouse:
    """Build an in-memory warehouse, e.g. ``make_warehouse(spark, contacts=[...], messages=[...])``."""
    return Warehouse(
        spark,
        lambda t: make_table_df(
            spark, t, rows_by_table.get(t.name.removeprefix("crm_"), [])
        ),
        NOW,
    )


def seed_store(store, **rows_by_table: list[dict]) -> None:
    """Seed a store with a plain Parquet file for each core table."""
    for table in model.CORE_TABLES:
        rows = fill_required_fields(
            table, rows_by_table.get(table.name.removeprefix("crm_"), [])
        )
        write_rows(Path(store.seed) / f"{table.name}.parquet", table.schema, rows)


def page(
    page_id: int,
    entity: str,
    records: list,
    pull_time: datetime = PULL_TIMES[0],
    **overrides,
) -> dict:
    request = {
        "page_id": page_id,
        "entity": entity,
        "extracted_at_utc": pull_time,
        "location_id": "L",
    }
    return request | {"payload": json.dumps({entity: records})} | overrides


def make_pages_df(spark: SparkSession, *pages: dict) -> DataFrame:
    return make_df(spark, PAGE_SCHEMA, pages)


def shard(name: str, content: bytes | str, modified_at: datetime = NOW) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"file_name": name, "modified_at_utc": modified_at, "file_bytes": data}


def files_of(spark: SparkSession, *shards: dict) -> DataFrame:
    return make_df(spark, FILE_SCHEMA, shards)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_rows(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point noise."""
    actual_counts, expected_counts = (
        Counter(
            tuple(sorted((k, _normalize_value(v)) for k, v in row.items()))
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected and missing:
        closest_match = max(missing, key=lambda row: len(set(row) & set(unexpected[0])))
        assert dict(unexpected[0]) == dict(closest_match)
    assert (unexpected[:3], missing[:3]) == ([], [])


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to fail from its ``call``-th call onward, and assert the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def make_csv(table: Table, *rows: dict) -> str:
    """Serialize rows as a well-formed CSV shard. Values must not contain commas or quotes."""

    def format_cell(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat()
        return "" if value is None else str(value)

    lines = [
        [format_cell(row[name]) for name in table.columns]
        for row in fill_required_fields(table, rows)
    ]
    return "\ufeff" + "".join(
        ",".join(line) + "\r\n" for line in [table.headers, *lines]
    )


def read_folder_contents(folder: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
