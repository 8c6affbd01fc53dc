"""Tests for loads, merges and the daily refresh: rejected rows, idempotency and recovery."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake import WarehouseStore, model
from leadlake.errors import AuditError, JobError, StepError
from leadlake.jobs import health, load, refresh, screening, tags
from leadlake.plans import views
from leadlake.session import StagedDataset
from leadlake.sources.exports import ExportFolder
from leadlake.sources.manifests import ENTRY_SCHEMA
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import StoredTable, VersionedFolder
from tests.support import (
    NOW,
    PULL_TIMES,
    ago,
    assert_same_rows,
    at,
    fill_required_fields,
    read_folder_contents,
    make_csv,
    files_of,
    seed_store,
    make_df,
    page,
    make_pages_df,
    collect_rows,
    shard,
    stopping_at,
    make_table_df,
    collect_tuples,
    make_warehouse,
)


def board(board_id: str, name: str) -> dict:
    return {"board_id": board_id, "board_name": name}


def stored_boards(store: WarehouseStore) -> list[tuple]:
    return collect_tuples(store.table(model.BOARDS).read(), "board_id", "board_name")


def test_load_deduplicates_quarantines_rejects_and_is_idempotent(spark, store):
    files_df = files_of(
        spark,
        shard(
            "Pipelines_part_9.csv",
            make_csv(model.BOARDS, board("a", "second"), board("", "keyless")),
        ),
        shard(
            "Pipelines_part_10.csv",
            make_csv(model.BOARDS, board("a", "first")) + "b,short\r\n",
        ),
        shard(
            "Pipelines_inc_20240131T090000Z_part_1.csv",
            make_csv(model.BOARDS, board("z", "later")),
        ),
    )
    count_cols = ("files", "rows_read", "rejected", "duplicates", "loaded")
    assert collect_tuples(
        load.load_warehouse(files_df, store, [model.BOARDS]), *count_cols
    ) == [(2, 4, 2, 1, 1)]
    assert collect_tuples(spark.sql("SELECT board_name FROM crm_boards")) == [
        ("first",)
    ]
    assert spark.table("daily_lead_funnel").isEmpty()

    assert collect_tuples(
        load.load_warehouse(files_df, store, [model.BOARDS]), *count_cols
    ) == [(2, 4, 2, 2, 0)]
    rejected_df = store.rejected(model.BOARDS).read()
    assert collect_tuples(rejected_df, "origin", "row_no", "reason", "column_name") == [
        ("Pipelines_part_10.csv", 3, "wrong_width", None),
        ("Pipelines_part_9.csv", 3, "missing_key", "board_id"),
    ]
    assert ("b,short",) in collect_tuples(rejected_df, "content")


def test_distinct_rejects_with_same_file_and_row_number_are_retained(spark, store):
    for line in ("first,bad", "second,bad"):
        files_df = files_of(
            spark, shard("Pipelines_part_1.csv", make_csv(model.BOARDS) + line)
        )
        load.load_table(files_df, model.BOARDS, store, truncate=True)
    rejected_df = load.rejected_rows(files_df, store, [model.BOARDS])
    assert collect_tuples(rejected_df, "row_no", "csv_line") == [
        (2, "first,bad"),
        (2, "second,bad"),
    ]


def test_load_overwrites_existing_rows_only_with_truncate(spark, store):
    seed_store(store, boards=[board("a", "old"), board("b", "old")])
    files_df = files_of(
        spark,
        shard(
            "Pipelines_part_1.csv",
            make_csv(model.BOARDS, board("a", "new"), board("A", "new")),
        ),
    )
    load.load_table(files_df, model.BOARDS, store)
    assert stored_boards(store) == [("A", "new"), ("a", "old"), ("b", "old")]
    load.load_table(files_df, model.BOARDS, store, truncate=True)
    assert stored_boards(store) == [("A", "new"), ("a", "new")]


def test_load_fails_on_row_count_mismatch(spark, store, monkeypatch):
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(
        PartitionedTable,
        "replace",
        lambda self, df, _: original_replace(self, df.limit(1)),
    )
    files_df = files_of(
        spark, shard("Pipelines_part_1.csv", make_csv(model.BOARDS, {}, {}))
    )
    with pytest.raises(JobError, match="holds 1 rows, not the 2 expected"):
        load.load_table(files_df, model.BOARDS, store)


def test_parquet_output_is_sorted_by_timestamp_with_column_statistics(spark, store):
    rows = [{"date_added_utc": at(f"2024-01-{day:02d}")} for day in (9, 2, 30, 17, 5)]
    files_df = files_of(
        spark, shard("Contacts_part_1.csv", make_csv(model.CONTACTS, *rows))
    )
    load.load_table(files_df, model.CONTACTS, store)
    (parquet_file,) = map(pq.ParquetFile, Path(store.path).rglob("part-*.parquet"))
    assert [ts.day for ts in parquet_file.read()["date_added_utc"].to_pylist()] == [
        2,
        5,
        9,
        17,
        30,
    ]
    column = parquet_file.metadata.row_group(0).column(
        model.CONTACTS.columns.index("date_added_utc")
    )
    assert column.statistics.max == at("2024-01-30")


def test_upsert_is_atomic_and_idempotent(spark, store):
    seed_store(store, boards=[board("a", "old"), board("b", "old")])
    increment_name = "Pipelines_inc_20240131T090000Z"
    content = make_csv(model.BOARDS, board("a", ""), board("c", "new"))
    files_df = files_of(
        spark, shard(f"{increment_name}_part_1.csv", content, at("2024-01-31T09:00"))
    )
    assert (
        load.find_latest_increment(files_df, model.BOARDS, "2024-01-31T09:00")
        == increment_name
    )
    assert (
        load.find_latest_increment(files_df, model.BOARDS, "2024-01-31T09:01") is None
    )

    with stopping_at(VersionedFolder, "publish"):
        load.upsert_increment(files_df, model.BOARDS, store, increment_name)
    assert stored_boards(store) == [("a", "old"), ("b", "old")]
    for _ in range(2):
        load.upsert_increment(files_df, model.BOARDS, store, increment_name)
        assert stored_boards(store) == [("a", None), ("b", "old"), ("c", "new")]


def test_messages_are_appended_exactly_once_after_interruption(spark, store):
    seed_store(store, messages=[{"message_id": "m1", "body": "stored"}])
    messages = [("m1", 1, "again"), ("m2", 3, "later"), ("m2", 2, "first")]
    rows = fill_required_fields(
        model.MESSAGES,
        [{"message_id": key, "feed_no": n, "body": body} for key, n, body in messages],
    )
    feed_df = make_df(spark, model.FEED_SCHEMA, rows)
    with stopping_at(VersionedFolder, "publish"):
        load.append_new_messages(feed_df, store)
    assert [load.append_new_messages(feed_df, store).count() for _ in range(2)] == [
        1,
        0,
    ]
    stored_df = store.table(model.MESSAGES).read()
    assert collect_tuples(stored_df, "message_id", "body") == [
        ("m1", "stored"),
        ("m2", "first"),
    ]


def test_validation_fails_on_unsafe_value_in_cleaned_record(spark):
    schema = model.BOARDS.schema.add("page_id", "long").add("record_no", "integer")
    records_df = make_df(
        spark, schema, fill_required_fields(model.BOARDS, [board("a", "line\nbreak")])
    )
    with pytest.raises(AuditError, match="Pipelines"):
        screening.validate_records(records_df, model.BOARDS)


def make_pull_pages(pull_no: int) -> list[dict]:
    """Build one pull's pages: an updated conversation and deal, plus a duplicate and a new message."""
    pull_time = PULL_TIMES[pull_no]
    label = f"pull {pull_no}"
    updated_at = (pull_time - timedelta(hours=1)).isoformat()
    base_fields = {"locationId": "L"}
    conversations = [
        base_fields
        | {"id": "v1", "lastMessageDate": updated_at, "lastMessageBody": label},
        base_fields | {"id": "quiet", "lastMessageDate": "2023-01-01"},
        {"id": "nowhere", "lastMessageDate": updated_at},
    ]
    deals = [
        base_fields | {"id": f"o{pull_no}", "updatedAt": updated_at, "name": label}
    ]
    messages = [{"id": key, "body": label} for key in ("m", f"m{pull_no}")]
    return [
        page(10 * pull_no, "conversations", conversations, pull_time),
        page(10 * pull_no + 1, "opportunities", deals, pull_time),
        page(10 * pull_no + 2, "messages", messages, pull_time, conversation_id="v1"),
        page(
            10 * pull_no + 3,
            "messages",
            [{"id": "ignored"}],
            pull_time,
            conversation_id="quiet",
        ),
    ]


EXPECTED_AFTER_TWO_PULLS = [
    [("v0", "stored"), ("v1", "pull 1")],
    [("o0", "pull 0"), ("o1", "pull 1")],
    [("m", "pull 0"), ("m0", "pull 0"), ("m1", "pull 1")],
]


@pytest.fixture
def loaded(store) -> WarehouseStore:
    conversations = [
        {"conversation_id": key, "last_message_body": "stored"} for key in ("v0", "v1")
    ]
    seed_store(
        store, conversations=conversations, contacts=[{"tag_list": "VIP|vip|new"}]
    )
    return store


def run_refresh(
    store: WarehouseStore, num_pulls: int, run_time="2024-02-01T06:30", **options
):
    pages_df = make_pages_df(
        store.spark,
        *(row for pull_no in range(num_pulls) for row in make_pull_pages(pull_no)),
    )
    return refresh.daily_refresh(
        pages_df, make_df(store.spark, ENTRY_SCHEMA, []), store, run_time, **options
    )


def refreshed_tables(store: WarehouseStore) -> list[list[tuple]]:
    snapshot = store.snapshot()
    return [
        collect_tuples(snapshot.conversations, "conversation_id", "last_message_body"),
        collect_tuples(snapshot.opportunities, "opportunity_id", "opp_name"),
        collect_tuples(snapshot.messages, "message_id", "body"),
    ]


def test_refresh_reads_watermarks_from_previous_manifests(loaded):
    run_refresh(loaded, 1, skip_messages=True)
    assert loaded.snapshot().messages.isEmpty()
    second_run = run_refresh(loaded, 2)
    assert [
        (increment.name, increment.since) for increment in second_run.increments
    ] == [
        ("Conversations_inc_20240202T060000Z", PULL_TIMES[0]),
        ("Opportunities_inc_20240202T060000Z", PULL_TIMES[0]),
        (
            "ConversationMessages_inc_20240201T060000Z",
            PULL_TIMES[0] - timedelta(days=2),
        ),
        (
            "ConversationMessages_inc_20240202T060000Z",
            PULL_TIMES[1] - timedelta(days=2),
        ),
    ]
    assert refreshed_tables(loaded) == EXPECTED_AFTER_TWO_PULLS
    assert run_refresh(loaded, 2, dry_run=True).increments == []
    assert collect_tuples(loaded.table(model.CONTACT_TAGS).read(), "tag_slug") == [
        ("new",),
        ("vip",),
    ]
    rejected_df = loaded.rejected(model.CONVERSATIONS).read()
    assert collect_tuples(rejected_df, "origin", "row_no", "reason", "column_name") == [
        ("page 0", 2, "missing_required", "location_id"),
        ("page 10", 2, "missing_required", "location_id"),
    ]


@pytest.mark.parametrize(
    ("owner", "name", "call"),
    [(StoredTable, "upsert", 2), (ExportFolder, "add_manifests", 1)],
    ids=["between merges", "before the manifests"],
)
def test_refresh_restarted_a_week_later_matches_uninterrupted_run(
    loaded, owner, name, call
):
    with stopping_at(owner, name, call):
        run_refresh(loaded, 2)
    run_refresh(loaded, 2, "2024-02-08T06:30")
    assert refreshed_tables(loaded) == EXPECTED_AFTER_TWO_PULLS


def test_audit_failure_reports_step_and_leaves_tables_unchanged(loaded, monkeypatch):
    def raise_audit_error(*_):
        raise AuditError("made to fail")

    before = refreshed_tables(loaded)
    monkeypatch.setattr(ExportFolder, "inspect", raise_audit_error)
    with pytest.raises(StepError, match="step 'audit' failed: made to fail"):
        run_refresh(loaded, 1)
    assert refreshed_tables(loaded) == before


def test_dry_run_returns_plan_without_writing(loaded):
    before = read_folder_contents(loaded.path)
    plan = run_refresh(loaded, 1, dry_run=True, lookback_days=5)
    assert plan.increments[0].since == at("2024-01-27T06:30")
    assert read_folder_contents(loaded.path) == before


def test_refresh_reuses_contact_fact_join_across_four_views(store, monkeypatch):
    seed_store(store, messages=[{"direction": "inbound", "date_added_utc": NOW}])
    reads_base_tables = {}

    def track_table_reads(name, view, warehouse):
        df = view(warehouse)
        reads_base_tables[name] = any("/crm_" in file for file in df.inputFiles())
        return df

    for name, view in views.VIEWS.items():
        monkeypatch.setitem(views.VIEWS, name, partial(track_table_reads, name, view))
    run_refresh(store, 0)
    journey_views = (
        "daily_lead_funnel",
        "funnel_cohorts",
        "lead_source_roi",
        "tag_engagement",
    )
    assert reads_base_tables == {
        name: name not in journey_views for name in views.VIEWS
    }


def test_shared_lead_journeys_preserve_view_results_with_null_and_duplicate_keys(spark):
    lead = {
        "contact_id": "c",
        "date_added_utc": ago(days=9),
        "lead_source": "",
        "tag_list": "A|b",
    }
    fact_rows = [
        {"contact_id": key, "date_added_utc": NOW} for key in ("c", "c", None, "gone")
    ]
    won_fields = {
        "opp_status": "Won",
        "monetary_value": Decimal("1.25"),
        "date_closed_utc": NOW,
    }
    baseline = make_warehouse(
        spark,
        contacts=[lead, lead, lead | {"contact_id": None}, {"tag_list": "a"}, {}],
        conversations=[row | {"conversation_id": "v"} for row in fact_rows],
        messages=[
            row | {"conversation_id": "v", "direction": "inbound"} for row in fact_rows
        ],
        opportunities=[row | won_fields for row in fact_rows],
        appointments=fact_rows,
    )
    with_journeys = views.with_lead_journeys(baseline)
    for name in (
        "daily_lead_funnel",
        "funnel_cohorts",
        "lead_source_roi",
        "tag_engagement",
    ):
        assert_same_rows(
            collect_rows(views.VIEWS[name](with_journeys)),
            collect_rows(views.VIEWS[name](baseline)),
        )
    assert views.lead_source_roi(
        with_journeys.narrowed(model.CONTACTS, baseline.contacts.limit(0))
    ).isEmpty()


@pytest.mark.parametrize(("level", "counts"), [("WARNING", 0), ("INFO", 1)])
def test_tag_bridge_is_counted_only_when_info_logging_is_enabled(
    loaded, caplog, level, counts
):
    caplog.set_level(level, tags.log.name)
    with mock.patch.object(
        StagedDataset, "count", mock.PropertyMock(return_value=2)
    ) as mock_count:
        tags.TagBridge(loaded).refresh()
    assert mock_count.call_count == counts


def test_health_check_reports_all_failing_tables_and_views(store):
    for table in model.CORE_TABLES:
        if table is not model.APPOINTMENTS:
            store.table(table).create()
    with pytest.raises(JobError, match="do not answer") as exc_info:
        health.warehouse_health(store.snapshot())
    assert str(exc_info.value).split(": ")[1].split(", ") == [
        "crm_appointments",
        "daily_lead_funnel",
        "funnel_cohorts",
        "agent_leaderboard",
        "lead_source_roi",
        "activity_decay",
    ]


def test_health_checks_read_every_column_and_stored_bridge_table(spark, store):
    seed_store(store, contacts=[{"contact_id": "c", "tag_list": "a"}])
    deal = {"contact_id": "c", "assigned_to_user_id": "u", "opp_status": "won"}
    deals_df = make_table_df(spark, model.OPPORTUNITIES, [deal])
    store.table(model.OPPORTUNITIES).replace(
        deals_df.withColumn("monetary_value", F.lit(1.5))
    )
    store.table(model.CONTACT_TAGS).replace(deals_df.withColumn("tag_slug", F.lit(1.5)))
    failing_views = "agent_leaderboard, lead_source_roi, tag_engagement"
    for check, expected_failures in [
        (health.warehouse_health, f"crm_opportunities, contact_tags, {failing_views}"),
        (health.check_views, failing_views),
        (health.smoke_check_views, failing_views),
    ]:
        with pytest.raises(JobError, match=f"do not answer: {expected_failures}$"):
            check(store.snapshot())


def test_deal_history_versions_each_change_and_skips_invalid_increments(
    spark, tmp_path, caplog
):
    def make_increment(hour: int, status: str) -> dict:
        row = {"opp_status": status, "extracted_at_utc": at(f"2024-01-31T{hour}:00")}
        file_name = f"Opportunities_inc_20240131T{hour}0000Z_part_1.csv"
        return shard(file_name, make_csv(model.OPPORTUNITIES, row))

    status_by_hour = {10: "open", 11: "won", 12: " padded", 13: "open"}
    files_df = files_of(
        spark, *(make_increment(*item) for item in status_by_hour.items())
    )
    deals_df = make_table_df(
        spark, model.OPPORTUNITIES, [{"opp_status": "open", "board_id": ""}]
    )
    history_df = load.build_deal_history(deals_df, files_df, str(tmp_path))
    assert collect_tuples(history_df, "version_no", "opp_status", "valid_to_utc") == [
        (1, "open", at("2024-01-31T11:00")),
        (2, "won", at("2024-01-31T13:00")),
        (3, "open", None),
    ]
    assert "Opportunities_inc_20240131T120000Z is skipped" in caplog.text
