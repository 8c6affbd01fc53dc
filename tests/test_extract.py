"""Tests for the extract jobs: resuming, extending, auditing and finalizing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadlake import model
from leadlake.errors import AuditError, JobError
from leadlake.jobs import extract, quality
from leadlake.jobs.increments import extract_increments
from leadlake.sources import entities, manifests
from leadlake.sources.exports import ExportFolder
from leadlake.sources.tables import VersionedFolder
from leadlake.tasks.shard_files import shard_name
from tests import brute_force
from tests.support import (
    PULL_TIMES,
    read_folder_contents,
    page,
    make_pages_df,
    stopping_at,
    collect_tuples,
    make_warehouse,
)

PAGES = [
    page(10 * n, "contacts", [{"id": f"c{n}a"}, {"id": f"c{n}b"}], PULL_TIMES[n])
    for n in range(3)
]
ALL_KEYS = ["c0a", "c0b", "c1a", "c1b", "c2a", "c2b"]


def exported_keys(exports: ExportFolder, extract_name: str = "Contacts") -> list[str]:
    """Return the keys in an extract's shards, in file order."""
    files = collect_tuples(exports.files_of(extract_name), "file_name", "file_bytes")
    return [row[0] for _, content in files for row in brute_force.csv_rows(content)[1:]]


def has_valid_manifest(exports: ExportFolder) -> bool:
    verdicts_df = manifests.verify_manifests(
        exports.files(), exports.manifest_entries()
    )
    return set(collect_tuples(verdicts_df, "verdict")) == {("ok",)}


def run(spark, exports, pages=PAGES, **options):
    return extract.extract_entity(
        make_pages_df(spark, *pages), entities.CONTACTS, exports, **options
    )


def test_shards_preserve_arrival_order(spark, exports):
    run(spark, exports, PAGES[::-1], shard_size=4)
    assert exported_keys(exports) == ALL_KEYS
    entries = collect_tuples(
        exports.manifest_entries(), "listed_rows", "shard_size", "extracted_at_utc"
    )
    assert entries == [(2, 4, PULL_TIMES[2]), (4, 4, PULL_TIMES[2])]


@pytest.mark.parametrize(
    "markers", [2, 3], ids=["between steps", "before the manifest"]
)
def test_interrupted_extract_resumes_without_data_loss_or_duplicates(
    spark, exports, markers
):
    with stopping_at(VersionedFolder, "publish", markers):
        run(spark, exports, pages_per_step=2)
    assert exports.manifest_entries().isEmpty()
    committed_keys = exported_keys(exports)
    resumed_df = run(spark, exports, pages_per_step=2)
    assert (
        committed_keys + [key for (key,) in collect_tuples(resumed_df, "contact_id")]
        == ALL_KEYS
    )
    assert exported_keys(exports) == ALL_KEYS
    assert has_valid_manifest(exports)


def test_building_manifest_does_not_finalize_interrupted_extract(spark, exports):
    with stopping_at(VersionedFolder, "publish", 2):
        run(spark, exports, pages_per_step=1)
    quality.build_manifests(exports.files(), exports.manifest_entries(), exports)
    assert exported_keys(exports) == ALL_KEYS[:2] and not exports.is_sealed("Contacts")
    run(spark, exports)
    assert exported_keys(exports) == ALL_KEYS and has_valid_manifest(exports)


def test_refreshed_folder_exposes_only_new_shards_to_loaders(spark, exports):
    run(spark, exports, shard_size=2)
    folder = Path(exports.path)
    stale_files = {
        "Contacts_part_7.csv": b"Id\r\nold\r\n",
        "Contacts.checkpoint.json": b"{}",
    }
    unrelated_files = {
        "Contacts_inc_20240131T090000Z_part_1.csv": b"Id\r\n",
        "ContactsB_part_1.csv": b"",
    }
    for name, content in (stale_files | unrelated_files).items():
        (folder / name).write_bytes(content)

    for pages in (PAGES, PAGES[:1]):
        extract.refresh_export_folder(
            make_pages_df(spark, *pages), entities.CONTACTS, exports, 4
        )
    csv_files = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.csv")
    }
    new_rows = brute_force.csv_rows(csv_files.pop(shard_name("Contacts", 0, 0, 1)))
    assert [row[0] for row in new_rows] == [
        "ContactId",
        "c0a",
        "c0b",
    ] and csv_files == unrelated_files
    assert [path.name for path in folder.glob("*.json")] == ["Contacts.manifest.json"]
    entries = collect_tuples(exports.manifest_entries(), "file_name", "listed_rows")
    assert entries == [(shard_name("Contacts", 0, 0, 1), 2)]
    assert set(stale_files.values()) <= set(
        read_folder_contents(folder / "_retired").values()
    )

    before = read_folder_contents(folder)
    invalid_df = spark.range(1).select(F.lit(" padded").alias("city"))
    with pytest.raises(AuditError):
        exports.replace_in_place(invalid_df, model.CONTACTS, PULL_TIMES[0], 4)
    assert read_folder_contents(folder) == before


def test_fresh_extract_after_refresh_leaves_no_duplicates(spark, exports):
    extract.refresh_export_folder(
        make_pages_df(spark, *PAGES), entities.CONTACTS, exports, 4
    )
    run(spark, exports, fresh=True)
    assert exported_keys(exports) == ALL_KEYS and has_valid_manifest(exports)
    assert not list(Path(exports.path).glob("Contacts*.*"))


def test_refresh_without_pages_preserves_watermark(spark, exports):
    for pages in (PAGES, []):
        extract.refresh_export_folder(
            make_pages_df(spark, *pages), entities.CONTACTS, exports
        )
    assert collect_tuples(
        exports.manifest_entries(), "listed_rows", "extracted_at_utc"
    ) == [(0, PULL_TIMES[2])]


def test_dimension_extract_handles_large_pull_history(spark, exports):
    history_df = spark.range(100_001).select(
        F.col("id").alias("page_id"),
        F.lit("users").alias("entity"),
        F.timestamp_seconds("id").alias("extracted_at_utc"),
    )
    latest_df = make_pages_df(spark, page(200_000, "users", [{"id": "u1"}]))
    pages_df = latest_df.unionByName(history_df, allowMissingColumns=True)
    extract.extract_dimension(pages_df, entities.USERS, exports)
    assert collect_tuples(
        exports.manifest_entries(), "listed_rows", "extracted_at_utc"
    ) == [(1, PULL_TIMES[0])]


def test_completed_extract_changes_only_with_extend_or_fresh(spark, exports):
    run(spark, exports, PAGES[:1])
    before = read_folder_contents(exports.path)
    assert run(spark, exports).isEmpty()
    assert read_folder_contents(exports.path) == before

    run(spark, exports, extend=True)
    assert exported_keys(exports) == ALL_KEYS
    assert before.items() <= read_folder_contents(exports.path).items()
    assert has_valid_manifest(exports)

    run(spark, exports, PAGES[1:2], fresh=True)
    assert exported_keys(exports) == ["c1a", "c1b"]
    assert has_valid_manifest(exports)


def test_audit_issue_fails_job_before_manifest_is_written(spark, exports):
    with pytest.raises(AuditError, match=r"Contacts \(6 issues\)"):
        run(spark, exports, choose=lambda df: df.withColumn("city", F.lit("a\tb")))
    assert exports.manifest_entries().isEmpty()


def test_boards_and_stages_write_one_file_each_and_overwrite_on_rerun(spark, exports):
    boards = [{"id": "b1", "stages": [{"id": "s1"}, {"id": "s2"}]}, {"id": "b2"}]
    extract.extract_boards_and_stages(
        make_pages_df(spark, page(1, "pipelines", boards)), exports
    )
    assert exported_keys(exports, "Pipelines") == ["b1", "b2"]
    assert exported_keys(exports, "PipelineStages") == ["s1", "s2"]
    extract.extract_boards_and_stages(
        make_pages_df(spark, page(2, "pipelines", boards[1:])), exports
    )
    assert (
        exported_keys(exports, "Pipelines"),
        exported_keys(exports, "PipelineStages"),
    ) == (["b2"], [])
    assert exports.files().count() == 2 and has_valid_manifest(exports)


def test_incremental_extract_ignores_other_extracts_even_if_invalid(spark, exports):
    exports.write(
        spark.range(1).select(F.lit(" padded").alias("contact_name")),
        model.CONVERSATIONS,
    )
    timestamps = {
        "old": "2024-01-31T11:59:59Z",
        "undated": None,
        "new": "2024-01-31T07:00:00-05:00",
    }
    records = [
        {"id": key, "lastMessageDate": timestamp}
        for key, timestamp in timestamps.items()
    ]
    pages = [page(n, "conversations", records, PULL_TIMES[n]) for n in range(2)]
    watermarks = dict.fromkeys(["Conversations", "Opportunities"], "2024-01-31T12:00")

    extract_increments(make_pages_df(spark, pages[0]), exports, watermarks)
    before = read_folder_contents(exports.path)
    second_run_df = extract_increments(
        make_pages_df(spark, *pages), exports, watermarks
    )
    assert collect_tuples(second_run_df, "increment_name", "row_id") == [
        ("Conversations_inc_20240202T060000Z", "new")
    ]
    assert exported_keys(exports, "Conversations_inc_20240201T060000Z") == ["new"]
    assert before.items() <= read_folder_contents(exports.path).items()
    assert collect_tuples(exports.manifest_entries(), "extracted_at_utc") == [
        (PULL_TIMES[0],),
        (PULL_TIMES[1],),
    ]


def test_pulls_in_same_second_share_an_increment(spark, exports):
    pages = [
        page(
            n,
            "opportunities",
            [{"id": f"o{n}", "updatedAt": 1}],
            PULL_TIMES[0].replace(microsecond=n),
        )
        for n in range(2)
    ]
    watermarks = dict.fromkeys(["Conversations", "Opportunities"], "1970-01-01")
    extract_increments(make_pages_df(spark, *pages), exports, watermarks)
    assert exported_keys(exports, "Opportunities_inc_20240201T060000Z") == ["o0", "o1"]


def test_unknown_owners_are_logged_and_job_fails_only_if_none_resolve(
    spark, exports, caplog
):
    warehouse = make_warehouse(
        spark, contacts=[{"assigned_to_user_id": owner} for owner in (" u1 ", "gone")]
    )
    with pytest.raises(JobError, match="none of the 2 owners"):
        extract.resolve_referenced_users(
            warehouse, make_pages_df(spark, page(1, "users", [])), exports
        )
    pages_df = make_pages_df(spark, page(1, "users", [{"id": "u1"}, {"id": "idle"}]))
    owners_df = extract.resolve_referenced_users(warehouse, pages_df, exports)
    assert collect_tuples(owners_df, "user_id", "found") == [
        ("gone", False),
        ("u1", True),
    ]
    assert exported_keys(exports, "Users") == ["u1"] and has_valid_manifest(exports)
    assert "['gone']" in caplog.text
