"""Tests for split reads, loading and repair of large CSV files. All corrupt data is synthetic."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import pytest

from leadlake import model
from leadlake.jobs import quality, repair, reporting, single_file
from leadlake.operators import audit
from leadlake.session import stage
from leadlake.sources import manifests, pieces, shards
from leadlake.sources.exports import ExportFolder
from leadlake.tasks import csv_ranges
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    make_csv,
    files_of,
    collect_rows,
    shard,
    collect_tuples,
)

CSV_FRAGMENTS = [
    b"a",
    b" ",
    b",",
    b",",
    b'"',
    b'"',
    b"\r\n",
    b"\n",
    b"\r",
    b"\0",
    b"\xe9",
    b"\xef\xbb\xbf",
]


def test_row_boundaries_are_independent_of_split_offset():
    for data in map(b"".join, product([b"a", b",", b'"', b"\n"], repeat=6)):
        row_ends, expected_state = csv_ranges.find_row_ends(data, csv_ranges.OPENS)
        rows = brute_force.parse_csv_records(data + b"a")[:-1]
        assert [len(text) + 1 for _, text in rows] == [
            end - start for start, end in zip([0, *row_ends], row_ends)
        ]
        for offset in (2, 3):
            head_ends, split_state = csv_ranges.find_row_ends(
                data[:offset], csv_ranges.OPENS
            )
            tail_ends, final_state = csv_ranges.find_row_ends(
                data[offset:], split_state
            )
            assert ([*head_ends, *(tail_ends + offset)], final_state) == (
                list(row_ends),
                expected_state,
            )


def test_split_reads_match_whole_file_rows_and_audit_findings(spark, tmp_path):
    rng = random.Random(5)
    folder = tmp_path / "two words"
    folder.mkdir()
    contents = [b"", b"Id\r\n1", b'\xef\xbb\xbf"I\nd",X\r\n' + b"1,2\r\n" * 30]
    contents += [b'Id\n"' + b"never closed\n" * 15, b"no line end " * 10]
    contents += [
        b"Id,X\r\n" + b"".join(rng.choices(CSV_FRAGMENTS, k=200)) for _ in range(2)
    ]
    for part_no, content in enumerate(contents):
        (folder / f"A b_part_{part_no}.csv").write_bytes(content)
    whole_files_df = shards.read_shard_files(spark, str(folder))
    splits = stage(pieces.read_file_splits(spark, str(folder), piece_bytes=64))
    assert splits.count > 12 and shards.filter_first_splits(splits.rows).count() == len(
        contents
    )

    def collect_data_rows(files_df) -> list[tuple]:
        rows_df = shards.split_csv_rows(files_df).filter(shards.is_data_row())
        return collect_tuples(rows_df, "file_name", "row_no", "row_text")

    assert collect_data_rows(splits.rows) == collect_data_rows(whole_files_df)
    actual_df, expected_df = (
        stage(audit.file_findings(df, 2)).rows for df in (splits.rows, whole_files_df)
    )
    for report in (*quality.AUDIT_REPORTS.values(), audit.gate):
        assert_same_rows(
            collect_rows(report(actual_df)), collect_rows(report(expected_df))
        )


def test_parallel_load_of_single_file_accounts_for_every_row(spark, store, tmp_path):
    rows = [
        {"board_id": f"b{n % 25}", "board_name": f'"row\r\n{n}, ""x"""'}
        for n in range(30)
    ]
    content = (
        make_csv(model.BOARDS, *rows, {"board_id": ""}) + "\r\nshort,row"
    ).encode()
    (tmp_path / "boards.csv").write_bytes(content)
    result_df = single_file.load_file(
        f"{tmp_path}/boards.csv", model.BOARDS, store, piece_bytes=300
    )
    assert_same_rows(
        collect_rows(result_df),
        brute_force.expected_load_results(model.BOARDS, content),
    )
    assert collect_tuples(store.rejected(model.BOARDS).read(), "row_no", "reason") == [
        (32, "missing_key"),
        (33, "wrong_width"),
        (34, "wrong_width"),
    ]
    field_issues_df = reporting.read_report(
        spark, f"{store.path}/file_audits/crm_boards", "fields"
    )
    assert collect_tuples(field_issues_df) == [("boards.csv", "Name", "newline", 30)]


def test_repair_cleans_shards_and_is_idempotent(spark, tmp_path):
    files_df = files_of(
        spark,
        shard(
            "A_part_1.csv",
            b'Id,X\n1," a,\tb"\n\n2,two  spaces\n3,4,5\n,\xe9\n6," none "',
        ),
        shard("A_part_2.csv", b""),
        shard("B_part_1.csv", "Id\r\n \r\n"),
    )
    repair.repair_shards(files_df, f"{tmp_path}/once")
    repaired = ExportFolder(spark, f"{tmp_path}/once")
    assert set(
        collect_tuples(
            repair.repair_shards(repaired.files(), f"{tmp_path}/twice"), "outcome"
        )
    ) == {("kept",)}
    for folder in ("once", "twice"):
        output_paths = sorted(Path(tmp_path, folder).glob("*.csv"))
        assert [path.read_bytes().decode() for path in output_paths] == [
            '\ufeffId,X\r\n1,"a, b"\r\n2,two  spaces\r\n,\ufffd\r\n6,\r\n',
            "\ufeff",
            '\ufeffId\r\n""\r\n',
        ]
    quarantined_df = reporting.read_report(spark, repaired.path, "_set_aside")
    assert collect_tuples(quarantined_df) == [
        ("A_part_1.csv", 3, ""),
        ("A_part_1.csv", 5, "3,4,5"),
    ]
    entries_df = repaired.manifest_entries()
    verdicts = collect_tuples(manifests.verify_manifests(repaired.files(), entries_df))
    # The empty file still has no header, so its schema differs from the extract's first shard.
    assert [verdict for *_, verdict in verdicts] == ["ok", "schema_differs", "ok"]
    assert set(collect_tuples(entries_df, "extracted_at_utc")) == {(NOW,)}
    with pytest.raises(FileExistsError):
        repair.repair_shards(files_df, repaired.path)


def test_shard_stats_from_outlines_match_whole_files(spark, tmp_path):
    rng = random.Random(6)
    contents = [b"", b"Id", b"\n" * 40, b"no line end " * 10, b'"never closed\n' * 15]
    contents += [
        b'\xef\xbb\xbf"' + b"a long\nheader " * 5 + b'",X\r\n' + b"1,2\r\n" * 30
    ]
    contents += [b"".join(rng.choices(CSV_FRAGMENTS, k=80)) for _ in range(12)]
    for part_no, content in enumerate(contents):
        (tmp_path / f"A b_part_{part_no}.csv").write_bytes(content)
    exports = ExportFolder(spark, str(tmp_path), piece_bytes=16)
    actual_df, expected_df = map(
        manifests.measure_shards, (exports.outlines(), exports.files())
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)
    with pytest.raises(ValueError, match="outlines"):
        manifests.measure_shards(exports.pieces())


def test_large_file_manifest_detects_single_byte_change(spark, tmp_path):
    csv_path = tmp_path / "A.csv"
    content = b"Id,X\r\n" + b"1,2\r\n" * 500
    csv_path.write_bytes(content)
    exports = ExportFolder(spark, str(tmp_path), piece_bytes=100)
    assert collect_tuples(exports.outlines(), "file_bytes") == [(b"Id,X\r\n",)]
    manifest_df = quality.build_manifests(
        exports.outlines(), exports.manifest_entries(), exports
    )
    assert collect_tuples(manifest_df, "row_count", "byte_count") == [
        (500, len(content))
    ]
    for new_content, expected_verdict in [
        (content, "ok"),
        (content[:-3] + b"3\r\n", "digest_differs"),
    ]:
        csv_path.write_bytes(new_content)
        verdicts_df = manifests.verify_manifests(
            exports.outlines(), exports.manifest_entries()
        )
        assert collect_tuples(verdicts_df, "verdict") == [(expected_verdict,)]


def test_repair_from_splits_matches_whole_file_repair(spark, tmp_path):
    rng = random.Random(7)
    folder = tmp_path / "edited"
    folder.mkdir()
    contents = [
        b"",
        b"Id\r\n1",
        b"Id,X\r\n" + b"1,2,3\r\n" * 30 + b'4," a\nb"\r\n' * 30,
    ]
    contents += [
        b"Id," + b"X" * 50 + b"\r\n" + b"".join(rng.choices(CSV_FRAGMENTS, k=300))
    ]
    for part_no, content in enumerate(contents):
        (folder / f"A_part_{part_no}.csv").write_bytes(content)
    exports = ExportFolder(spark, str(folder), piece_bytes=64)

    def run_repair(files_df, output_dir: str) -> tuple[list, dict]:
        outcomes = collect_tuples(
            repair.repair_shards(files_df, str(tmp_path / output_dir))
        )
        return outcomes, {
            path.name: path.read_bytes()
            for path in tmp_path.glob(f"{output_dir}/*.csv")
        }

    outcomes, output_files = run_repair(exports.pieces(), "cut")
    assert (outcomes, output_files) == run_repair(exports.files(), "whole")
    assert len(output_files) == len(contents)
