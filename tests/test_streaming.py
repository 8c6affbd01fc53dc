"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from leadlake import WarehouseStore, model
from leadlake.errors import JobError
from leadlake.queries import load_duckdb_sql
from leadlake.sources import entities, pages, shards
from leadlake.sources.landed import stream_landed
from leadlake.sources.tables import StoredTable
from leadlake.streaming import ingest, messages
from leadlake.streaming.ingest import IncrementUpserter, await_all
from leadlake.tasks import reply_times
from tests.brute_force import ExpectedResults, parse_extract_name
from tests.hostile import LANDED_SCHEMAS, write_adversarial_snapshot
from tests.support import (
    ago,
    assert_same_rows,
    make_csv,
    files_of,
    page,
    read_rows,
    collect_rows,
    run_sql,
    shard,
    stopping_at,
    collect_tuples,
    write_rows,
)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("streamed")
    write_adversarial_snapshot(folder, seed=2)
    return folder


@pytest.fixture
def seeded(spark, snapshot, tmp_path) -> WarehouseStore:
    return WarehouseStore(spark, str(tmp_path / "warehouse"), str(snapshot))


def write_landing_files(folder: Path, table: str, *chunks: list[dict]) -> str:
    """Write one file per chunk to a landing folder, with increasing modification times."""
    for chunk in chunks:
        file_index = len(list(folder.glob("*.parquet")))
        path = folder / f"{file_index}.parquet"
        write_rows(path, LANDED_SCHEMAS[table], chunk)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(folder)


@pytest.fixture
def feed_in_thirds(spark, snapshot, tmp_path):
    rows = sorted(
        read_rows(snapshot / "message_feed.parquet"), key=lambda row: row["feed_no"]
    )
    source = write_landing_files(
        tmp_path / "feed", "message_feed", rows[:500], rows[450:1000], rows[1000:]
    )
    return stream_landed(spark, source, model.FEED_SCHEMA, files_per_batch=1)


def test_ingest_processes_only_new_pages_after_restart(spark, tmp_path):
    folder, results = str(tmp_path / "tables"), []
    for chunks in ([[1], [2]], [], [[3]]):
        page_chunks = [
            [page(n, "contacts", [{"id": f"c{n}"}]) for n in chunk] for chunk in chunks
        ]
        stream = pages.stream_pages(
            spark, write_landing_files(tmp_path / "pages", "api_pages", *page_chunks), 1
        )
        await_all(*ingest.ingest_pages(stream, folder, [entities.CONTACTS]))
        results.append(
            collect_tuples(
                ingest.read_ingested(spark, folder, entities.CONTACTS), "contact_id"
            )
        )
    assert results == [
        [("c1",), ("c2",)],
        [("c1",), ("c2",)],
        [("c1",), ("c2",), ("c3",)],
    ]


def test_json_files_are_ingested_incrementally(spark, tmp_path):
    partition_dir = (
        tmp_path / "landing/entity=contacts/pull=20240201T060000Z/location=L"
    )
    partition_dir.mkdir(parents=True)
    for page_id in (1, 2):
        (partition_dir / f"{page_id}.json").write_text(
            f'{{"contacts": [\n{{"id": "c{page_id}"}}]}}'
        )
        stream = pages.stream_page_files(spark, str(tmp_path / "landing"))
        await_all(
            *ingest.ingest_pages(stream, str(tmp_path / "tables"), [entities.CONTACTS])
        )
    ingested_df = ingest.read_ingested(
        spark, str(tmp_path / "tables"), entities.CONTACTS
    )
    assert collect_tuples(ingested_df, "page_id", "contact_id") == [
        (1, "c1"),
        (2, "c2"),
    ]


def test_incremental_upserts_resume_after_failure(spark, snapshot, seeded, tmp_path):
    files = read_rows(snapshot / "csv_shards.parquet")
    names = sorted(
        {
            parse_extract_name(f["file_name"])
            for f in files
            if "Opportunities_inc" in f["file_name"]
        }
    )
    chunks = [
        [file for file in files if parse_extract_name(file["file_name"]) == name]
        for name in names
    ]
    stream = shards.stream_shard_table(
        spark, write_landing_files(tmp_path / "shards", "csv_shards", *chunks), 1
    )
    upserter = IncrementUpserter(seeded, model.OPPORTUNITIES)
    with stopping_at(StoredTable, "upsert", 2):
        await_all(upserter.start(stream))
    upserter.current.compact()
    await_all(upserter.start(stream))
    expected = list(ExpectedResults(snapshot).stream_upsert_opportunities())
    assert_same_rows(collect_rows(upserter.current.read()), expected)
    audit_results = collect_tuples(upserter.verdicts.read(), "extract_name", "passed")
    assert audit_results == list(zip(names, [True, False, True, True], strict=True))
    assert not seeded.rejected(model.OPPORTUNITIES).read().isEmpty()


def test_out_of_order_increment_raises(spark, store):
    def make_increment(hour: int):
        content = make_csv(model.BOARDS, {"board_name": f"at {hour}"})
        return files_of(
            spark, shard(f"Pipelines_inc_20240131T{hour}0000Z_part_1.csv", content)
        )

    upserter = IncrementUpserter(store, model.BOARDS)
    upserter.apply(make_increment(15))
    with pytest.raises(JobError, match="after their turn"):
        upserter.apply(make_increment(12))
    assert collect_tuples(upserter.current.read(), "board_name") == [("at 15",)]


def test_messages_are_deduplicated_across_batches_and_restart(
    snapshot, seeded, feed_in_thirds
):
    with stopping_at(StoredTable, "append", 2):
        await_all(messages.append_messages(feed_in_thirds, seeded))
    seeded.table(model.MESSAGES).compact()
    await_all(messages.append_messages(feed_in_thirds, seeded))
    expected_sql = (
        f"SELECT * EXCLUDE (is_new) FROM ({load_duckdb_sql('stream_append_messages')})"
    )
    assert_same_rows(
        collect_rows(seeded.snapshot().messages), run_sql(snapshot, expected_sql)
    )


@pytest.mark.parametrize(
    "step", ["replace", "retire"], ids=["before counting", "after counting"]
)
def test_hourly_counts_survive_restart_and_compaction(
    spark, snapshot, feed_in_thirds, tmp_path, step
):
    volume = messages.HourlyVolume(spark, str(tmp_path / "volume"))
    with stopping_at(StoredTable, step, 2):
        await_all(volume.start(feed_in_thirds))
    volume.counts.compact()
    await_all(volume.start(feed_in_thirds))
    assert_same_rows(
        collect_rows(volume.read()),
        run_sql(snapshot, load_duckdb_sql("stream_hourly_volume")),
    )


def test_reply_state_survives_restart_and_compaction(spark, snapshot, tmp_path):
    rows = sorted(
        read_rows(snapshot / "message_feed.parquet"), key=lambda row: row["feed_no"]
    )
    source = write_landing_files(tmp_path / "feed", "message_feed", rows[:500])
    feed = stream_landed(spark, source, model.FEED_SCHEMA, files_per_batch=1)
    replies = messages.ReplyState(spark, str(tmp_path / "replies"))
    await_all(*replies.start(feed))
    write_landing_files(tmp_path / "feed", "message_feed", rows[450:1000], rows[1000:])
    with stopping_at(StoredTable, "upsert"):
        await_all(*replies.start(feed))
    replies.state.compact()
    await_all(*replies.start(feed))
    assert_same_rows(
        collect_rows(replies.state.read()),
        run_sql(snapshot, load_duckdb_sql("stream_reply_state")),
    )


def test_late_inbound_message_makes_existing_outbound_the_first_reply(spark, tmp_path):
    def make_messages(direction: str, *hours_ago: int) -> list[dict]:
        row = {"conversation_id": "v", "direction": direction}
        return [row | {"date_added_utc": ago(hours=n)} for n in hours_ago]

    replies = messages.ReplyState(spark, str(tmp_path / "replies"))
    results = []
    for chunk in (
        make_messages("outbound", 9, 7, 5),
        make_messages("inbound", 1),
        make_messages("inbound", 8),
    ):
        source = write_landing_files(tmp_path / "feed", "message_feed", chunk)
        await_all(*replies.start(stream_landed(spark, source, model.FEED_SCHEMA)))
        results.append(
            collect_tuples(
                replies.state.read(), "first_outbound_after_utc", "is_waiting"
            )
        )
    assert results == [[], [(None, True)], [(ago(hours=7), True)]]


def test_batch_updates_state_only_for_its_conversations(spark, tmp_path):
    def make_messages(conversation_ids: range) -> list[dict]:
        row = {"direction": "inbound", "date_added_utc": ago(hours=1)}
        return [row | {"conversation_id": f"v{n}"} for n in conversation_ids]

    replies = messages.ReplyState(spark, str(tmp_path / "replies"))
    for size in (90, 2):
        source = write_landing_files(
            tmp_path / "feed", "message_feed", make_messages(range(size))
        )
        queries = replies.start(stream_landed(spark, source, model.FEED_SCHEMA))
        await_all(*queries)
    state_operators = [query.lastProgress.stateOperators[0] for query in queries]
    assert [(op.numRowsTotal, op.numRowsUpdated) for op in state_operators] == [
        (90, 2)
    ] * 2


def test_hourly_state_is_created_only_for_hours_with_timestamps_to_prune(
    spark, tmp_path
):
    def make_messages(conversation_id: str, minutes_ago: range) -> list[dict]:
        row = {"conversation_id": conversation_id, "direction": "outbound"}
        return [row | {"date_added_utc": ago(minutes=n)} for n in minutes_ago]

    chunk = make_messages("daily", range(0, 14_400, 1_440)) + make_messages(
        "automated", range(20)
    )
    source = write_landing_files(tmp_path / "feed", "message_feed", chunk, chunk)
    replies = messages.ReplyState(spark, str(tmp_path / "replies"))
    queries = replies.start(stream_landed(spark, source, model.FEED_SCHEMA))
    await_all(*queries)
    assert [query.lastProgress.stateOperators[0].numRowsTotal for query in queries] == [
        1,
        2,
    ]
    assert [query.lastProgress.numInputRows for query in queries] == [
        2 * len(chunk),
        11,
    ]


def test_first_reply_is_correct_for_sparse_and_dense_hours_with_dirty_rows(
    spark, tmp_path
):
    rng, input_rows = random.Random(0), []
    replies = messages.ReplyState(spark, str(tmp_path / "replies"))
    for directions in (
        ["outbound"],
        ["Outbound", None],
        ["outbound", "inbound"],
        ["INBOUND", ""],
    ):
        chunk = [
            {
                "conversation_id": rng.choice([None, "", *map(str, range(150))]),
                "direction": rng.choice(directions),
                "date_added_utc": rng.choice(
                    [None, *(ago(minutes=5 * n) for n in range(30))]
                ),
            }
            for _ in range(400)
        ]
        source = write_landing_files(
            tmp_path / "feed", "message_feed", chunk, chunk[:50], []
        )
        await_all(*replies.start(stream_landed(spark, source, model.FEED_SCHEMA)))
        input_rows += [row for row in chunk if row["conversation_id"] is not None]
    write_rows(tmp_path / "message_feed.parquet", model.FEED_SCHEMA, input_rows)
    assert_same_rows(
        collect_rows(replies.state.read()),
        run_sql(tmp_path, load_duckdb_sql("stream_reply_state")),
    )


def test_hot_key_is_reduced_before_shuffle():
    hot_pdf = pd.DataFrame({"conversation_id": "hot", "micros": range(10_000)})
    (reduced_pdf,) = reply_times.drop_settled(
        [hot_pdf.assign(is_inbound=hot_pdf["micros"] % 3 == 2)]
    )
    assert reduced_pdf["micros"].tolist() == [0, 1, 2, 3, 9_998, 9_999]


@pytest.mark.parametrize("seed", range(20))
def test_two_level_state_tracks_first_reply_after_each_message(seed):
    rng = random.Random(seed)
    states = {}
    seen = {True: [], False: []}

    def apply_with_state(update_fn, key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        state = SimpleNamespace(exists=key in states, get=states.get(key))
        state.update = lambda value: states.update({key: value})
        return next(update_fn(key, [batch], state))

    for step in range(60):
        is_inbound = step > 15 and rng.random() < 0.3
        micros = (
            rng.randrange(-8, 60 - step * is_inbound) * reply_times.HOUR_MICROS // 8
        )
        seen[is_inbound].append(micros)
        timestamps = {
            "inbound": [micros] * is_inbound,
            "outbound": [micros] * (not is_inbound),
        }
        hour_key = ("v", micros // reply_times.HOUR_MICROS)
        hourly_pdf = apply_with_state(
            reply_times.remember_hour, hour_key, pd.DataFrame([timestamps])
        )
        output_row = apply_with_state(
            reply_times.remember_conversation, ("v",), hourly_pdf
        ).iloc[0]
        if seen[True]:
            actual, expected = (
                min(
                    (sent_at for sent_at in outbound if sent_at > min(seen[True])),
                    default=None,
                )
                for outbound in (output_row["outbound"], seen[False])
            )
            assert (min(output_row["inbound"]), actual) == (min(seen[True]), expected)
        assert len(states["v",][1]) <= 11
