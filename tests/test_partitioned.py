"""Tests for shuffles, pruning and compaction in time-partitioned, key-bucketed tables."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from leadlake import model
from leadlake.jobs import load
from leadlake.session import MAX_BROADCAST_ROWS_SETTING, create_local_df
from leadlake.sources import tables
from leadlake.sources.partitioned import (
    ROWS_PER_FILE_SETTING,
    PartitionSpec,
    PartitionedTable,
)
from leadlake.sources.tables import VersionedFolder
from tests.support import NOW, ago, at, stopping_at, collect_tuples

SCHEMA = "id string, added timestamp, owner string"
DAILY_SPEC = PartitionSpec(days=1, buckets=2, rows=1_000)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that broadcasts at most five rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "5")
    return session


@pytest.fixture
def rows() -> dict[str, tuple]:
    return {f"k{n}": (ago(days=n % 10) if n else None, f"o{n % 7}") for n in range(200)}


@pytest.fixture
def table(session, tmp_path, rows) -> PartitionedTable:
    table = PartitionedTable(
        session, str(tmp_path / "it's here"), SCHEMA, "id", "added", "owner"
    )
    table.replace(make_single_partition_df(session, rows), DAILY_SPEC)
    return table


def make_single_partition_df(session, rows: dict[str, tuple]):
    return create_local_df(session, listed(rows), SCHEMA).coalesce(1)


def listed(rows: dict[str, tuple]) -> list[tuple]:
    return sorted((key, *values) for key, values in rows.items())


def scanned_periods(rows) -> set[str]:
    return set(re.findall(r"period=([\w-]+)", " ".join(rows.inputFiles())))


def test_large_deltas_join_by_bucket_without_shuffling_base(
    session, table, rows, capsys
):
    for owner in ("first", "second"):
        updates = {f"k{n}": (NOW, owner) for n in range(190, 205)}
        outcomes = load.upsert_rows(table, make_single_partition_df(session, updates))
    merged_df = load.with_outcomes(table, outcomes)
    expected = {key: (*values, "kept") for key, values in rows.items()}
    expected |= {key: (*values, "replaced") for key, values in updates.items()}
    assert collect_tuples(merged_df) == listed(expected)

    merged_df.explain()
    plan_above_scan, scan, _ = re.split(
        "(FileScan.*)", capsys.readouterr().out, maxsplit=1
    )
    assert "Bucketed: true" in scan and plan_above_scan.count("ShuffledHashJoin") == 2
    assert not re.search("Exchange|Sort", plan_above_scan)


def test_seed_is_rewritten_when_deltas_exceed_broadcast_limit(session, tmp_path, rows):
    make_single_partition_df(session, rows).write.parquet(
        seed_path := str(tmp_path / "seed")
    )
    table = PartitionedTable(
        session, str(tmp_path / "table"), SCHEMA, "id", "added", seed=seed_path
    )
    for batch_size, reads_seed in [(3, True), (4, False)]:
        updates = {f"k{n}": (NOW, f"of {batch_size}") for n in range(batch_size)}
        table.upsert(make_single_partition_df(session, updates), "id")
        assert any("/seed/" in file for file in table.read().inputFiles()) == reads_seed
    assert collect_tuples(table.read()) == listed(rows | updates)


def test_compaction_rewrites_only_changed_partitions_and_window_reads_are_pruned(
    session, table, rows
):
    moved_rows = {"k9": (ago(days=1), "moved")}
    late_rows = {"late": (ago(days=5), "o1")}
    table.upsert(make_single_partition_df(session, moved_rows), "id")
    table.append(make_single_partition_df(session, late_rows))
    rows |= moved_rows | late_rows
    with stopping_at(VersionedFolder, "publish"):
        table.compact()

    files_before = set(table.read().inputFiles())
    for _ in ("before compaction", "after it"):
        recent_df = table.window(ago(days=2))
        assert scanned_periods(recent_df) == {"2024-01-29", "2024-01-30", "2024-01-31"}
        assert collect_tuples(recent_df) == [
            row for row in listed(rows) if row[1] and row[1] >= ago(days=2)
        ]
        assert "k9" not in dict(
            collect_tuples(table.window(until=ago(days=9)), "id", "owner")
        )
        assert collect_tuples(table.look_up(["o2"])) == [
            row for row in listed(rows) if row[2] == "o2"
        ]
        table.compact()
    rewritten_periods = re.findall(
        r"period=([\w-]+)", " ".join(set(table.read().inputFiles()) - files_before)
    )
    assert set(rewritten_periods) == {"2024-01-22", "2024-01-26", "2024-01-30"}
    assert sum("period=" in path for path in table.superseded()) == 3
    assert (
        collect_tuples(table.read()) == listed(rows)
        and table.current().notes["base_rows"] == 201
    )


def test_random_upserts_and_appends_produce_expected_rows(
    session, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_BATCHES", 2)
    rng = random.Random(3)
    timestamps = [
        None,
        at("0001-01-01"),
        at("9999-12-31T23:59"),
        at("1969-12-31T23:59"),
        ago(days=3),
    ]
    for step in range(4):
        updates = {
            f"k{rng.randrange(220)}": (rng.choice(timestamps), f"s{step}")
            for _ in range(3)
        }
        inserts = {f"new{step}": (rng.choice(timestamps), "added")}
        table.upsert(make_single_partition_df(session, updates), "id")
        table.append(make_single_partition_df(session, inserts))
        rows |= updates | inserts
    assert (
        collect_tuples(table.read()) == listed(rows)
        and len(table.current().batches) <= 5
    )
    table.compact()
    assert collect_tuples(table.window()) == [row for row in listed(rows) if row[1]]


def test_compaction_skips_partitions_below_threshold_without_restoring_stale_rows(
    session, table, rows
):
    today = "2024-01-31"
    partitions_before = table.current().notes["parts"]
    late_rows = {f"late{n}": (ago(days=n), "late") for n in range(1, 10)}
    today_rows = {f"fresh{n}": (NOW, "fresh") for n in range(12)}
    updates = {
        "k9": (NOW, "from a period that rests"),
        "late3": (NOW, "from a batch that waits"),
        "k10": (ago(days=4), "to a period that rests"),
        "k20": (NOW, "within the due period"),
    }
    table.append(make_single_partition_df(session, late_rows | today_rows))
    version_before_upsert = table.current().number
    table.upsert(make_single_partition_df(session, updates), "id")
    rows |= late_rows | today_rows | updates

    table.compact(least_share=0.5)
    version = table.current()
    assert {
        p
        for p, batch in version.notes["parts"].items()
        if batch != partitions_before[p]
    } == {today}
    assert sorted(version.notes["sizes"].values()) == [2, 8]
    assert collect_tuples(table.read()) == listed(rows)
    assert collect_tuples(table.window(NOW)) == [
        row for row in listed(rows) if row[1] == NOW
    ]
    assert collect_tuples(table.changed_since(version_before_upsert, "id")) == listed(
        updates
    )

    table.compact(least_share=0.5)
    assert table.current() == version
    table.compact()
    assert (
        collect_tuples(table.read()) == listed(rows)
        and not table.current().notes["sizes"]
    )
    assert table.current().notes["base_rows"] == len(rows)


def test_auto_compaction_does_not_rewrite_historical_partitions(
    session, tmp_path, rows
):
    session = session.newSession()
    session.conf.set(ROWS_PER_FILE_SETTING, "10")
    table = PartitionedTable(session, str(tmp_path), SCHEMA, "id", "added")
    table.replace(make_single_partition_df(session, rows), DAILY_SPEC)
    historical_files = set(table.window(until=ago(days=1)).inputFiles())

    inserts = {f"late{n}": (ago(days=n), "late") for n in range(1, 10)}
    inserts |= {f"fresh{n}": (NOW, "fresh") for n in range(50)}
    table.append(make_single_partition_df(session, inserts))
    assert historical_files < set(table.read().inputFiles())
    assert list(table.current().notes["sizes"].values()) == [9]
    assert collect_tuples(table.read()) == listed(rows | inserts)


def test_skewed_partition_is_split_across_tasks_and_still_merges_by_bucket(
    session, tmp_path
):
    session = session.newSession()
    session.conf.set(ROWS_PER_FILE_SETTING, "50")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "5")
    table = PartitionedTable(session, str(tmp_path), SCHEMA, "id", "added")
    rows = {f"k{n}": (ago(days=1 + n % 10), "usual") for n in range(1_000)}
    rows |= {f"bulk{n}": (NOW, "imported") for n in range(1_000)}
    table.replace(
        make_single_partition_df(session, rows),
        PartitionSpec(days=1, buckets=2, rows=16_000),
    )

    rows_per_file = dict(
        collect_tuples(
            table.read().select(F.input_file_name().alias("f")).groupBy("f").count()
        )
    )
    task_ids = re.findall(r"period=2024-01-31/part-(\d+)", " ".join(rows_per_file))
    assert max(rows_per_file.values()) <= 300 and len(set(task_ids)) > 2
    assert len(table.window(until=ago(days=1)).inputFiles()) == 10 * 2

    updates = {f"bulk{n}": (NOW, "merged") for n in range(0, 1_000, 20)}
    table.upsert(make_single_partition_df(session, updates), "id")
    assert collect_tuples(table.read()) == listed(rows | updates)


def test_partition_spec_scales_with_table_size(session, tmp_path):
    session = session.newSession()
    session.conf.set(ROWS_PER_FILE_SETTING, "10")
    table = PartitionedTable(session, str(tmp_path), SCHEMA, "id", "added")
    df = make_single_partition_df(
        session, {f"k{n}": (ago(days=n % 12), None) for n in range(90)}
    )
    specs = [table.grid_for(df, n_rows) for n_rows in (90, 1_440, 14_400)]
    assert [(spec.days, spec.buckets) for spec in specs] == [(4, 3), (1, 12), (1, 120)]

    table.append(df.limit(1))
    table.append(df.filter(F.col("id") != "k0"))
    assert table.current().notes["grid"] == vars(specs[0]) and table.count() == 90


def test_bloom_filter_excludes_missing_id(session, tmp_path):
    table = PartitionedTable(
        session, str(tmp_path), "id bigint, owner string", "id", None, "owner"
    )
    owner = F.sha2(F.col("id").cast("string"), 256)
    table.replace(session.range(30_000).withColumn("owner", owner))
    (file,) = Path(tmp_path).rglob("*.parquet")
    probe_sql = (
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'owner', '8')"
    )
    assert duckdb.sql(probe_sql).fetchall() == [(True,)]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key string, value bigint", "key")
    df = spark.range(200).selectExpr("string(id) AS key", "id AS value")
    table.replace(df, PartitionSpec(days=1, buckets=8, rows=200))
    table.upsert(df.filter("value = 7").selectExpr("key", "-value AS value"), "key")

    ((bucket,),) = collect_tuples(spark.sql("SELECT pmod(hash('42'), 8)"))
    ((upserted_bucket,),) = collect_tuples(spark.sql("SELECT pmod(hash('7'), 8)"))
    # Corrupt all other buckets to verify that they are never read.
    for other_bucket in set(range(8)) - {bucket, upserted_bucket}:
        (file,) = tmp_path.glob(f"base-*/*/part-*_{other_bucket:05d}.*")
        file.write_bytes(b"not Parquet")
    assert collect_tuples(table.get(["42", "7"])) == [("42", 42), ("7", -7)]
    assert collect_tuples(table.get([])) == []
