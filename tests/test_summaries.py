"""Tests that summaries match a full recomputation after any refresh and avoid full scans."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from leadlake import WarehouseStore, model
from leadlake.jobs import load
from leadlake.plans import lookups, views
from leadlake.session import create_local_df
from leadlake.sources import lookup
from leadlake.sources.lookup import ROWS_PER_ROW_GROUP_SETTING, LookupTable
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import VersionedFolder
from leadlake.summaries import contacts, load_warehouse_with_summaries
from leadlake.summaries.contacts import ContactIndex
from leadlake.summaries.keys import KeyIndex
from leadlake.summaries.reach import ReachBitmaps
from leadlake.summaries.threads import ThreadSummaries
from tests.brute_force import contacts_like
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    fill_required_fields,
    seed_store,
    collect_rows,
    stopping_at,
    make_table_df,
    collect_tuples,
)

ROWS_PER_GROUP = 100


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that writes lookup tables with small row groups."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_ROW_GROUP_SETTING, ROWS_PER_GROUP)
    return session


@pytest.fixture
def store(session, tmp_path) -> WarehouseStore:
    return WarehouseStore(session, str(tmp_path))


def keys(session, *range_args: int):
    return session.range(*range_args).select(F.col("id").cast("string").alias("key"))


def reads_messages(df) -> bool:
    return any("/crm_messages" in file for file in df.inputFiles())


@pytest.mark.parametrize("size", [2_000, 100_000])
def test_key_index_reads_are_bounded_regardless_of_table_size(session, tmp_path, size):
    index = KeyIndex(PartitionedTable(session, str(tmp_path), "key string", "key"))
    index.source.replace(keys(session, size))
    index.refresh()
    with mock.patch.object(
        PartitionedTable, "read", side_effect=AssertionError("a scan")
    ):
        added = load.append_new_keys(index, keys(session, -1_000, 1_000, 250), ["key"])
    assert collect_tuples(added.rows) == [("-1000",), ("-250",), ("-500",), ("-750",)]
    assert 0 < index.stored.rows_read.value <= 4 * ROWS_PER_GROUP


def test_key_index_catches_up_after_failure_and_external_writes(session, tmp_path):
    table = PartitionedTable(session, str(tmp_path), "key string", "key")

    def append(*range_args: int) -> int:
        return load.append_new_keys(
            KeyIndex(table), keys(session, *range_args), ["key"]
        ).count

    assert (append(3), append(4)) == (3, 1)
    table.append(keys(session, 4, 6))
    table.compact()
    with stopping_at(VersionedFolder, "publish"):
        append(7)
    with mock.patch.object(
        KeyIndex, "_rebuild", side_effect=AssertionError("a rebuild")
    ):
        assert append(7) == 1
    table.replace(keys(session, 2))
    assert append(3) == 1 and collect_tuples(table.read()) == [("0",), ("1",), ("2",)]


def test_lookup_finds_edge_case_keys_across_files(session, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "GROUPS_PER_FILE", 2)
    prefixes = ["", "\0", "Z", "\xe9", "\uffee", "\U0001f600", "x" * 10_000]
    rows = [
        (f"{prefix}{suffix}", suffix)
        for prefix in prefixes
        for suffix in ["", *map(str, range(99))]
    ]
    table = LookupTable(
        session, str(tmp_path / "two words"), "key string, value string"
    )
    for batch in (rows[::2], rows[1::2]):
        table.append(create_local_df(session, batch, table.schema))
    keys_df = create_local_df(
        session, [*rows[::25], ("z", None), (None, None)], table.schema
    )
    assert collect_tuples(table.find(keys_df)) == sorted(rows[::25])


def make_messages(
    conversation_id: str, direction: str, *hours_ago: float | None
) -> list[dict]:
    row = {
        "conversation_id": conversation_id,
        "contact_id": "c",
        "direction": direction,
    }
    return [
        row
        | {
            "message_id": f"{conversation_id}{direction}{n}",
            "date_added_utc": n and ago(hours=n),
        }
        for n in hours_ago
    ]


STORED_MESSAGES = [
    *make_messages("late", "outbound", 900, 700, 500, 1),
    *make_messages("late", "inbound", 400),
    *make_messages("opened late", "outbound", 9, 7, 5),
    *make_messages("waiting", "Inbound", 30, None),
    *make_messages("quiet", "outbound", 3),
]
NEW_MESSAGES = [
    *make_messages("late", "inbound", 700),
    *make_messages("opened late", "inbound", 8),
    *make_messages("waiting", "outbound", 31, 30, 3),
    *make_messages("new", "inbound", 2),
    *make_messages("new", None, 1),
]


@pytest.fixture
def shop(store) -> WarehouseStore:
    conversation_ids = {
        row["conversation_id"] for row in STORED_MESSAGES + NEW_MESSAGES
    }
    seed_store(
        store,
        messages=STORED_MESSAGES,
        conversations=[
            {"conversation_id": cid, "contact_id": "c"} for cid in conversation_ids
        ],
        contacts=[
            {
                "contact_id": "c",
                "assigned_to_user_id": "u",
                "date_added_utc": ago(days=40),
            }
        ],
    )
    return store


def test_views_from_incremental_summaries_match_full_recomputation(shop):
    summaries = [ThreadSummaries(shop), ReachBitmaps(shop)]
    for summary in summaries:
        summary.refresh()
    shop.table(model.MESSAGES).append(
        make_table_df(shop.spark, model.MESSAGES, NEW_MESSAGES)
    )
    assert (
        load_warehouse_with_summaries(shop).threads is None
        and load_warehouse_with_summaries(shop).heatmap is None
    )

    # Simulate a failure after new IDs are mapped to integers but before their bitmaps are stored.
    with stopping_at(VersionedFolder, "publish", 2):
        summaries[1].refresh()
    for summary in summaries:
        with mock.patch.object(
            summary, "_rebuild", side_effect=AssertionError("a rebuild")
        ):
            summary.refresh()
            summary.refresh()
    assert list(summaries[0].stored.current().notes["sizes"].values()) == [4]

    for name in (
        "response_times",
        "message_heatmap",
        "funnel_cohorts",
        "agent_leaderboard",
    ):
        view = views.VIEWS[name](load_warehouse_with_summaries(shop, NOW))
        assert_same_rows(
            collect_rows(view), collect_rows(views.VIEWS[name](shop.snapshot(NOW)))
        )
        assert reads_messages(view) == (name == "agent_leaderboard")
    assert not reads_messages(summaries[1].reach())


def test_in_order_messages_are_merged_without_reading_history(shop):
    summaries = ThreadSummaries(shop)
    summaries.refresh()
    new_messages = make_messages("quiet", "inbound", 2) + make_messages(
        "quiet", "outbound", 1
    )
    summaries.source.append(make_table_df(shop.spark, model.MESSAGES, new_messages))
    with mock.patch.multiple(PartitionedTable, read=None, window=None):
        summaries.refresh()
    summary_df = summaries.stored.read()
    actual = collect_tuples(
        summary_df, "conversation_id", "messages", "first_outbound_after_utc"
    )
    assert ("quiet", 3, ago(hours=1)) in actual


def test_contact_index_matches_full_scan_and_reads_only_candidates(store, monkeypatch):
    monkeypatch.setattr(contacts, "CONTACTS_PER_SLICE", 400)
    # All contact data is synthetic.
    names = [
        "Ann Velmar",
        "ann",
        "\xc9mile",
        "Emile",
        "50% off_",
        "a\\b",
        "x\ny",
        "\U0001f600z",
    ]
    names.append("")
    contact_rows = [
        {"full_name": name, "date_added_utc": ago(days=n % 3)}
        for n, name in enumerate(names)
    ]
    contact_rows += [
        {"email": f"p{n}@example.test", "phone": f"+1555{n * 7:07d}"}
        for n in range(900)
    ]
    seed_store(store, contacts=[*contact_rows, {}])
    index = ContactIndex(store)
    index.refresh()

    terms = [
        " ANN ",
        "\xe9mile",
        "emile",
        "n",
        "z",
        "_z",
        "ar",
        "%",
        "",
        "____",
        "a%r",
        "x_y",
    ]
    terms.append("a\\b")
    terms += [
        "p7@example.test",
        "@example.test",
        "+1555000_007",
        "0% o",
        "nobody",
        "velmar" * 500,
    ]
    results_df = index.search(
        create_local_df(store.spark, [(t,) for t in terms], "search_text string"), 3
    )
    expected = []
    for term in terms:
        matches = contacts_like(
            fill_required_fields(model.CONTACTS, contact_rows), term.strip()
        )
        ids = [row["contact_id"] for row in matches]
        expected += [
            (term, len(ids), *hit) for hit in [*enumerate(ids[:3], 1)] or [(0, None)]
        ]
    assert collect_tuples(
        results_df, "search_text", "matches", "row_no", "contact_id"
    ) == sorted(expected)

    warehouse = load_warehouse_with_summaries(store)
    indexed_df = lookups.find_contact(warehouse, " VELMAR ")
    assert (
        collect_tuples(indexed_df)
        == collect_tuples(lookups.find_contact(store.snapshot(), " VELMAR "))
        != []
    )
    assert not any("/crm_contacts" in file for file in indexed_df.inputFiles())
    assert warehouse.contacts_like.__self__.stored.rows_read.value <= ROWS_PER_GROUP
