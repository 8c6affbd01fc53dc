"""Tests for the physical plan properties that let reports scale to very large tables."""

from __future__ import annotations

import re

import pytest

from leadlake import Warehouse, model
from leadlake.jobs import reporting
from leadlake.operators import audit
from leadlake.plans import deals, funnel, lookups, responses, tags, views
from leadlake.session import MAX_BROADCAST_ROWS_SETTING
from leadlake.sources import entities, landed, shards
from leadlake.sources.pages import read_pages
from leadlake.sources.tables import StoredTable
from tests.support import NOW


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def large(session, data_dir) -> Warehouse:
    return Warehouse.open(session, data_dir, NOW)


@pytest.fixture
def plan_of(capsys):
    def explain(df, execute: bool = False) -> str:
        if execute:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name", [name for name in views.VIEWS if name != "response_times"]
)
def test_views_scan_each_table_once_without_broadcast_or_single_partition(
    large, plan_of, name
):
    plan = plan_of(views.VIEWS[name](large))
    assert not re.search(
        "Python|Cartesian|Broadcast|SinglePartition|Window|Expand", plan
    )
    assert all(
        len(find_file_scans(plan, table.name)) <= 1 for table in model.CORE_TABLES
    )
    assert "body" not in plan


def test_response_times_uses_salted_join_and_broadcasts_only_hot_keys(large, plan_of):
    plan = plan_of(views.response_times(large))
    assert not re.search("Python|Cartesian|SinglePartition|Window|body", plan)
    assert re.search(r"SortMergeJoin \[conversation_id#\d+, _slice", plan)
    assert "xxhash64(message_id" in plan
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n.*?- (\w+)", plan)
    assert set(broadcast_inputs) == {"TakeOrderedAndProject"}


@pytest.mark.parametrize(
    ("report", "table"),
    [(funnel.funnel_window, "crm_contacts"), (tags.new_leads_by_tag, "crm_contacts")],
)
def test_time_filters_are_pushed_down(large, plan_of, report, table):
    scans = find_file_scans(plan_of(report(large)), table)
    pushdown_pattern = r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date_added_utc"
    assert scans and all(re.search(pushdown_pattern, scan) for scan in scans)


def test_response_times_scans_messages_twice(large, plan_of):
    plan = plan_of(views.response_times(large), execute=True)
    assert len(find_file_scans(plan, "crm_messages")) == 2


def test_executive_reports_share_one_message_aggregation(large, tmp_path, monkeypatch):
    message_readers = set()
    original_replace = StoredTable.replace

    def spy_replace(table, df):
        if any("crm_messages" in file for file in df.inputFiles()):
            message_readers.add(table.path.rpartition("/")[2])
        return original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    reporting.write_executive_reports(large, str(tmp_path), ["list a"])
    recent_message_readers = {"awaiting_reply", "agent_throughput"}
    assert message_readers - recent_message_readers == {
        "response_sla",
        "hourly_message_totals",
    }


def test_small_cohort_filters_history_with_broadcast_semi_join_before_shuffle(
    large, plan_of
):
    lines = plan_of(funnel.recent_cohorts(large, weeks=1)).splitlines()
    for table in ("crm_messages", "crm_opportunities"):
        (scan,) = find_file_scans("\n".join(lines), table)
        nodes_above_scan = [
            line
            for line in lines[: lines.index(scan)]
            if re.search("Exchange|Join", line)
        ]
        assert (
            "BroadcastHashJoin" in nodes_above_scan[-1]
            and "LeftSemi" in nodes_above_scan[-1]
        )


def test_wins_ledger_salts_joins_when_lookups_exceed_broadcast_limit(
    session, data_dir, plan_of
):
    session = session.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "1")
    plan = plan_of(deals.wins_ledger(Warehouse.open(session, data_dir, NOW)))
    assert all(
        re.search(rf"{key}#\d+, _slice", plan) for key in ("user_id", "board_id")
    )


def test_message_search_applies_page_limit_before_shuffle(large, plan_of):
    before_shuffle = plan_of(lookups.search_messages(large)).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit.*21, Partial", before_shuffle)


def test_message_search_salts_conversations_for_large_page_size(large, plan_of):
    plan = plan_of(lookups.search_messages(large, page_size=5_000))
    first_shuffle = plan.rpartition("Exchange")[2]
    assert re.match(r" hashpartitioning\(conversation_id#\d+, _w", first_shuffle)


def test_reports_do_not_scan_tables_for_unused_metrics(large, plan_of):
    assert not find_file_scans(
        plan_of(funnel.rank_lead_sources(large)), "crm_appointments"
    )
    assert not find_file_scans(plan_of(funnel.funnel_window(large)), "crm_appointments")


def test_response_distribution_scans_history_once_with_column_pruning(large, plan_of):
    scans = find_file_scans(
        plan_of(responses.response_distribution(large), execute=True), "crm_messages"
    )
    (history_scan,) = [
        scan for scan in scans if "GreaterThanOrEqual(date_added_utc" not in scan
    ]
    assert (
        "LessThan(date_added_utc" in history_scan and "message_id" not in history_scan
    )


def test_name_lookup_does_not_shuffle_contacts(large, plan_of):
    assert "hashpartitioning" not in plan_of(lookups.recent_messages(large))


def test_cleaning_and_parsing_avoid_python_udfs_and_shuffles(
    session, data_dir, large, plan_of, monkeypatch
):
    monkeypatch.setattr(landed, "ENOUGH_SPLITS_PER_CORE", 0)
    pages_df = read_pages(session, f"{data_dir}/api_pages.parquet")
    shards_df = shards.read_shard_table(session, f"{data_dir}/csv_shards.parquet")
    for df in (
        entities.MESSAGES.records(pages_df),
        shards.parse_typed_rows(shards_df, model.MESSAGES),
        audit.audit_file_bytes(shards_df),
        views.contact_tags(large),
    ):
        assert not re.search("Python|Exchange", plan_of(df))


def test_table_with_few_splits_is_repartitioned_to_default_parallelism(spark, data_dir):
    pages_df = read_pages(spark, f"{data_dir}/api_pages.parquet")
    assert pages_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_entity_and_file_name_filters_are_pushed_down(session, data_dir, plan_of):
    pages_df = read_pages(session, f"{data_dir}/api_pages.parquet")
    shards_df = shards.read_shard_table(session, f"{data_dir}/csv_shards.parquet")
    assert "EqualTo(entity,users)" in plan_of(entities.USERS.records(pages_df))
    assert "StringStartsWith(file_name,Users" in plan_of(
        shards.filter_by_extract(shards_df, "Users")
    )
