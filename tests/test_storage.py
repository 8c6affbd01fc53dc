"""Tests for stored tables, CSV shards, manifests and the database. Corrupt data is synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from leadlake import model, session
from leadlake.errors import AuditError
from leadlake.functions import csv_text
from leadlake.jobs import quality
from leadlake.operators import audit
from leadlake.sources import manifests, shards, tables
from leadlake.sources.exports import ExportFolder
from leadlake.sources.files import Folder
from leadlake.sources.landed import stream_landed
from leadlake.sources.tables import StoredTable
from leadlake.tasks.shard_files import shard_name
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    read_folder_contents,
    make_csv,
    files_of,
    collect_rows,
    shard,
    make_table_df,
    collect_tuples,
)


@pytest.fixture
def numbers(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "numbers"), "id bigint")


def test_reads_are_snapshot_isolated(spark, numbers):
    numbers.replace(spark.range(2))
    snapshot_df = numbers.read()
    numbers.append(spark.range(5, 6))
    assert collect_tuples(numbers.read()) == [(0,), (1,), (5,)]
    numbers.replace(spark.range(9, 10))
    assert (collect_tuples(snapshot_df), collect_tuples(numbers.read())) == (
        [(0,), (1,)],
        [(9,)],
    )
    assert len(numbers.superseded()) == 2


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.replace(spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        numbers.replace(
            spark.range(8).select((1 / (F.col("id") - 7)).cast("long").alias("id"))
        )
    assert collect_tuples(numbers.read()) == [(0,)]


def test_publish_rejects_stale_base_version(numbers):
    stale_version = numbers.current()
    numbers.create()
    with pytest.raises(FileExistsError):
        numbers.publish(stale_version, [], {})


def test_current_returns_latest_version(numbers):
    for version in range(1, 20):
        numbers.publish(numbers.current(), [], {})
        assert numbers.current().number == version


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, step int")
    table.replace(spark.range(1_000).withColumn("step", F.lit(0)))
    for step in (1, 2, 3):
        table.upsert(spark.range(1).withColumn("step", F.lit(step)), "id")
    assert spark.read.parquet(f"{tmp_path}/*-*").count() == 1_003
    assert collect_tuples(table.read().groupBy("step").count()) == [(0, 999), (3, 1)]


def test_repeated_writes_keep_table_correct_and_storage_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_BATCHES", 2)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    schema = "id bigint, step int"
    expected = dict.fromkeys(range(60), 0)
    StoredTable(spark, str(tmp_path), schema).replace(
        session.create_local_df(spark, expected.items(), schema)
    )
    (previous_run_batch,) = tmp_path.glob("batch-*")
    table = StoredTable(spark, str(tmp_path), schema)
    for step in range(1, 13):
        changed = {0: step, 7 * step: step}
        added = {100 + step: step}
        table.upsert(session.create_local_df(spark, changed.items(), schema), "id")
        table.append(session.create_local_df(spark, added.items(), schema))
        table.retire()
        expected |= changed | added
        assert collect_tuples(table.read()) == sorted(expected.items())
        assert (
            len(table.current().batches) <= 5 and len(list(tmp_path.glob("*-*"))) <= 9
        )
    assert str(previous_run_batch) in table.superseded()


def test_cannot_remove_folder_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_subfolder("theirs")


def test_temporary_stages_removes_only_data_staged_in_its_scope(spark):
    def create_staging_dir(_=None) -> Path:
        file, *_ = session.stage(spark.range(1)).rows.inputFiles()
        return Path(urlparse(file).path).parent

    persistent_dir = create_staging_dir()
    with session.temporary_stages(spark):
        (temp_dir,) = session.map_concurrently(spark, create_staging_dir, [None])
        assert temp_dir.exists()
    assert (persistent_dir.exists(), temp_dir.exists()) == (True, False)


def test_reading_missing_path_raises(spark, numbers):
    with pytest.raises(FileNotFoundError):
        numbers.read()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_landed(spark, numbers.path, "id bigint")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
    configured = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///s"}
    )
    session.new_scratch_path(configured, "x")
    context.setCheckpointDir.assert_called_once_with("hdfs:///s")


def users(spark, count: int):
    rows = [{"user_id": f"u{n:02d}"} for n in range(count)]
    return make_table_df(spark, model.USERS, rows).coalesce(1)


def shard_contents(exports) -> dict[str, bytes]:
    return dict(collect_tuples(exports.files(), "file_name", "file_bytes"))


def test_shards_are_filled_in_order_with_one_bom_and_header_each(spark, exports):
    exports.write(users(spark, 12), model.USERS, shard_size=5)
    files = shard_contents(exports)
    assert list(files) == [shard_name("Users", 1, 0, n) for n in (1, 2, 3)]
    keys = []
    for content in files.values():
        assert (
            content.startswith(b"\xef\xbb\xbfUserId,")
            and content.count(b"\xef\xbb\xbf") == 1
        )
        assert content.endswith(b"\r\n") and content.count(b"\n") == content.count(
            b"\r\n"
        )
        keys.append([row[0] for row in brute_force.csv_rows(content)[1:]])
    assert keys == [
        [f"u{n:02d}" for n in range(12)][start : start + 5] for start in (0, 5, 10)
    ]


def test_large_exports_rename_and_retire_shards_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadlake.sources.shards.RENAMES_PER_TASK", 2)
    exports = ExportFolder(spark, str(tmp_path / "two words"))
    fetched, fetch = [], Folder._paths
    monkeypatch.setattr(
        Folder, "_paths", lambda *args: fetched.extend(fetch(*args)) or fetch(*args)
    )
    with mock.patch.object(
        Folder, "rename", autospec=True, side_effect=Folder.rename
    ) as rename:
        exports.write(users(spark, 5), model.USERS, shard_size=1)
        exports.write(users(spark, 3), model.USERS, shard_size=1)
        exports.seal({"Users": NOW}, 1)
        assert exports.files().count() == 3
    assert not [call for call in rename.call_args_list if ".csv" in call.args[2]]
    assert not [path for path in fetched if ".csv" in path]
    file_names = sorted(path.name for path in tmp_path.rglob("*.csv"))
    assert file_names == [shard_name("Users", 1, 0, n) for n in (1, 2, 3)]
    assert len(list(tmp_path.rglob("*.csv.retired"))) == 5


def test_audit_includes_empty_files(spark, tmp_path):
    (tmp_path / "A b_part_1.csv").write_text("Id\n1\n")
    (tmp_path / "A_part_2.csv").touch()
    findings = audit.file_findings(shards.read_shard_files(spark, str(tmp_path)))
    assert collect_tuples(
        audit.byte_report(findings), "physical_lines", "logical_rows"
    ) == [(0, 0), (2, 2)]


def test_each_task_writes_headers_to_its_shards(spark, exports):
    exports.write(
        make_table_df(spark, model.USERS, [{}] * 50), model.USERS, shard_size=4
    )
    files = [
        brute_force.csv_rows(content) for content in shard_contents(exports).values()
    ]
    assert all(
        rows.index(model.USERS.headers) == 0 and len(rows) <= 5 for rows in files
    )
    assert sum(len(rows) - 1 for rows in files) == 50


def test_task_retries_do_not_affect_shards_or_counts(spark, exports):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is lost")

    keys = spark.range(40, numPartitions=2).select(
        F.col("id").cast("string").alias("user_id")
    )
    flaky_df = keys.mapInArrow(fail_first_attempt, keys.schema)
    exports.write(flaky_df, model.USERS, shard_size=7)
    files = [
        brute_force.csv_rows(content) for content in shard_contents(exports).values()
    ]
    assert [row[0] for rows in files for row in rows[1:]] == [str(n) for n in range(40)]
    assert session.stage(flaky_df).count == 40


def test_failed_attempt_with_more_rows_leaves_no_extra_shard_or_manifest_entry(
    spark, exports
):
    def pad_and_fail_once(batches):
        (batch,) = batches
        yield batch
        if TaskContext.get().attemptNumber() == 0:
            yield from [batch] * 20
            time.sleep(2)
            raise RuntimeError("the executor is lost")

    keys = spark.range(10_000, numPartitions=1).select(
        F.col("id").cast("string").alias("user_id")
    )
    exports.write(
        keys.mapInArrow(pad_and_fail_once, keys.schema), model.USERS, shard_size=6_000
    )
    exports.seal({"Users": NOW}, 6_000)
    assert collect_tuples(exports.manifest_entries(), "listed_rows") == [
        (4_000,),
        (6_000,),
    ]
    assert len(list(Path(exports.path).rglob("*.csv"))) == 2


def test_uncommitted_shard_fails_manifest_creation(spark, exports):
    exports.write(users(spark, 1), model.USERS)
    (shard_path,) = Path(exports.path).rglob("*.csv")
    shard_path.with_name("Users_part_9.csv").write_bytes(shard_path.read_bytes())
    with pytest.raises(AuditError, match="1 shards .* not as they were written"):
        exports.seal({"Users": NOW}, 2)


def test_duplicate_file_name_fails_verification(spark, exports):
    exports.write(users(spark, 1), model.USERS)
    exports.seal({"Users": NOW}, 2)
    (shard_path,) = Path(exports.path).rglob("*.csv")
    Path(exports.path, shard_path.name).write_bytes(shard_path.read_bytes())
    results = manifests.verify_manifests(exports.files(), exports.manifest_entries())
    assert collect_tuples(results, "verdict") == [("repeated",)] * 2


def test_export_supports_overwrite_and_append(spark, exports):
    exports.write(users(spark, 9).repartition(3), model.USERS, shard_size=2)
    exports.write(users(spark, 9).repartition(3), model.USERS, shard_size=None)
    before_append = shard_contents(exports)
    assert [content.count(b"\n") for content in before_append.values()] == [10]
    exports.write(users(spark, 0), model.USERS, append=True)
    header_only = make_csv(model.USERS).encode()
    assert shard_contents(exports) == before_append | {
        shard_name("Users", 2, 0, 1): header_only
    }


def test_special_characters_round_trip_through_csv_export(spark, exports):
    bodies = [
        "a,b",
        'say "hi"',
        "lf\nin",
        "crlf\r\nin",
        "cr\r",
        " pad ",
        "back\\",
        "#x",
        "nul\0",
    ]
    df = make_table_df(spark, model.MESSAGES, [{"body": body} for body in bodies])
    exports.write(
        df.drop("direction").withColumn("extra", F.lit(1)),
        model.MESSAGES,
        shard_size=None,
    )
    (content,) = shard_contents(exports).values()
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    assert [row["Body"] for row in reader] == bodies
    typed_df = shards.parse_typed_rows(exports.files(), model.MESSAGES).select(
        *model.MESSAGES.columns
    )
    assert_same_rows(collect_rows(typed_df), collect_rows(df))


CSV_FRAGMENTS = [
    b"a",
    b"b",
    b",",
    b",",
    b'"',
    b'"',
    b"\r\n",
    b"\n",
    b"\r",
    b" ",
    b"\0",
    b"\xe9",
    b"\xc2\xa0",
]
CSV_FRAGMENTS += [b"\xef\xbb\xbf", b"\xf0\x9f\x98", b"\xf0\x9f\x98\x80", b"\xcc\x81"]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_csv_parsing_and_audit_match_brute_force_on_random_bytes(spark, rng):
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(14))) for _ in range(1_500)
    ]
    contents += [b"Id,Text\r\na," + content for content in contents]
    files = files_of(
        spark, *(shard(f"{n:04d}", content) for n, content in enumerate(contents))
    )
    rows = F.transform(csv_text.split_rows(F.col("file_bytes")), csv_text.split_cells)
    expected = [brute_force.csv_rows(content) for content in contents]
    assert [
        parsed for _, parsed in collect_tuples(files.select("file_name", rows))
    ] == expected

    audit_counts = collect_tuples(
        audit.file_findings(files),
        "file_name",
        "physical_lines",
        "wrong_width_rows",
        "field_issues",
    )
    assert [file_counts[1:] for file_counts in audit_counts] == [
        (
            content.count(b"\n"),
            sum(len(row) != len(rows[0]) for row in rows[1:]),
            sum(
                len(brute_force.find_cell_issues(cell))
                for row in rows[1:]
                for cell in row
            ),
        )
        for content, rows in zip(contents, expected, strict=True)
    ]


def test_large_cell_is_audited_without_truncation(spark):
    cell = 'x""\U0001f600 ' * 100_000
    findings = audit.file_findings(
        files_of(spark, shard("A_part_1.csv", f'Id,Body\r\n1,"{cell}"\r\n'))
    )
    assert collect_tuples(
        audit.long_cell_report(findings), "column_name", "cell_length"
    ) == [("Body", 400_000)]
    assert collect_tuples(audit.field_report(findings), "issue") == [("untrimmed",)]


def test_quality_gate_checks_encoding_and_empty_keys_only_in_strict_mode(spark):
    files = files_of(
        spark,
        shard("A_part_1.csv", b"Id,X\n1,\xe9\n"),
        shard("B.csv", "\ufeffId,X\r\n,2\r\n"),
    )
    findings = audit.file_findings(files)
    assert collect_tuples(audit.gate(findings), "extract_name", "passed") == [
        ("A", True),
        ("B", True),
    ]
    assert collect_tuples(audit.gate(findings, strict=True), "total_issues") == [
        (1,),
        (1,),
    ]


def test_manifest_describes_shards_and_detects_modifications(spark, exports):
    exports.write(users(spark, 3), model.USERS, shard_size=2)
    exports.seal({"Users": NOW}, 2)
    manifest = json.loads(
        Path(exports.path, exports.notes("Users")["manifest"]).read_text()
    )
    assert at(manifest.pop("created_at_utc")) > NOW
    assert manifest == {
        "entity": "Users",
        "extracted_at_utc": "2024-01-31T06:30:00.000Z",
        "schema_fingerprint": hashlib.sha256(
            "\n".join(model.USERS.headers).encode()
        ).hexdigest(),
        "columns": model.USERS.headers,
        "row_count_total": 3,
        "shard_size": 2,
        "shards": [
            {
                "file": name,
                "rows": n,
                "bytes": len(data),
                "sha256": hashlib.sha256(data).hexdigest(),
            }
            for (name, data), n in zip(
                shard_contents(exports).items(), (2, 1), strict=True
            )
        ],
    }
    shard_path = next(Path(exports.path).rglob(shard_name("Users", 1, 0, 2)))
    shard_path.write_bytes(shard_path.read_bytes().replace(b"u02", b"u99"))
    results = manifests.verify_manifests(exports.files(), exports.manifest_entries())
    assert [status for *_, status in collect_tuples(results)] == [
        "ok",
        "digest_differs",
    ]


def test_build_manifests_creates_only_missing_manifests(spark, exports):
    exports.write(users(spark, 1), model.USERS)
    for name in ("Pipelines_inc_20240131T090000Z", "Contacts"):
        Path(exports.path, f"{name}_part_1.csv").write_text("Id\r\n1\r\n")
    existing = {
        "entity": "Contacts",
        "extracted_at_utc": "2024-01-02",
        "shards": [{"file": "x"}],
    }
    Path(exports.path, "Contacts.manifest.json").write_text(json.dumps(existing))
    before = read_folder_contents(exports.path)

    new_manifests = quality.build_manifests(
        exports.files(), exports.manifest_entries(), exports
    )
    assert collect_tuples(new_manifests, "extract_name") == [
        ("Pipelines_inc_20240131T090000Z",),
        ("Users",),
    ]
    assert before.items() <= read_folder_contents(exports.path).items()
    high_water_marks = manifests.compute_high_water_marks(
        exports.manifest_entries(), NOW, 1, ["Contacts", "Pipelines", "Tags"]
    )
    assert collect_tuples(high_water_marks, "entity", "since_utc") == [
        ("Contacts", at("2024-01-02")),
        ("Pipelines", at("2024-01-31T09:00")),
        ("Tags", at("2024-01-30T06:30")),
    ]
    assert quality.build_manifests(
        exports.files(), exports.manifest_entries(), exports
    ).isEmpty()
