"""End-to-end CLI tests, from raw API pages to reports."""

from __future__ import annotations

import shlex

import pytest

from leadlake import model
from leadlake.cli import main
from leadlake.jobs.reporting import read_report
from leadlake.streaming.ingest import IncrementUpserter
from leadlake.tasks.shard_files import shard_name
from tests.support import NOW, make_csv, seed_store, collect_tuples


@pytest.fixture
def run(spark, data_root, tmp_path):
    placeholders = {
        "pages": f"--pages {data_root}/sf0.001/api_pages.parquet",
        "exports": f"--exports {tmp_path}/exports",
        "warehouse": f"--warehouse {tmp_path}/warehouse",
        "snapshot": data_root / "sf0.001",
        "tmp": tmp_path,
    }
    return lambda command: main(shlex.split(command.format(**placeholders)), spark)


def test_extract_then_load_matches_direct_page_load(spark, run, store, tmp_path):
    for command in (
        "extract contacts {pages} {exports} --shard-size 10",
        "audit {exports} --show 1",
        "verify-manifests {exports}",
        "load {exports} {warehouse} --only Contacts",
        "load-pages {pages} --warehouse {tmp}/direct",
        "report search table=contacts limit=200 --warehouse {tmp}/direct --save {tmp}/found",
    ):
        assert run(command) == 0, command
    direct_df = spark.read.parquet(str(tmp_path / "found")).drop("row_no")
    assert collect_tuples(store.snapshot().contacts) == collect_tuples(direct_df) != []


def test_export_and_table_maintenance_commands(spark, run, store, exports, tmp_path):
    seed_store(store, contacts=[{"tag_list": "vip", "date_updated_utc": NOW}])
    assert run("refresh-export users {pages} {exports} --shard-size 10") == 0
    increment = "Opportunities_inc_20240131T090000Z"
    csv_text = make_csv(
        model.OPPORTUNITIES, {"opportunity_id": "o1"}, {"opportunity_id": ""}
    )
    (tmp_path / "exports" / f"{increment}_part_1.csv").write_bytes(csv_text.encode())
    upserter = IncrementUpserter(store, model.OPPORTUNITIES)

    assert run("rejected-rows {exports} {warehouse} --save {tmp}/rejected") == 0
    assert run("deal-history {exports} {warehouse} --output {tmp}/history") == 0
    assert (
        run("audience --wanted VIP {warehouse} --output {tmp} --as-of 2024-12-31") == 0
    )
    upserter.apply(exports.files())
    assert run("compact Opportunities {warehouse}") == 0

    assert (tmp_path / "exports" / shard_name("Users", 0, 0, 2)).exists()
    rejected = collect_tuples(
        spark.read.parquet(f"{tmp_path}/rejected"), "entity", "row_no", "reason"
    )
    assert ("Opportunities", 3, "missing_key") in rejected
    assert collect_tuples(
        read_report(spark, str(tmp_path), "audience"), "matched_tags"
    ) == [("vip",)]
    for deals_df in (
        read_report(spark, str(tmp_path), "history"),
        upserter.current.read(),
    ):
        assert collect_tuples(deals_df, "opportunity_id", "increment_name") == [
            ("o1", increment)
        ]


def test_loads_single_file_and_looks_up_records(spark, run, tmp_path):
    deals = [{"contact_id": key, "date_added_utc": NOW} for key in "aab"]
    (tmp_path / "deals.txt").write_bytes(make_csv(model.OPPORTUNITIES, *deals).encode())
    assert run("load-file Opportunities {tmp}/deals.txt {warehouse}") == 0
    assert run("load-file Opportunities {tmp}/none.csv {warehouse}") == 1
    assert (
        run(
            "look-up Opportunities {warehouse} --id a --since 2024-01-31 --save {tmp}/a"
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/a"), "contact_id") == [
        ("a",),
        ("a",),
    ]
    assert run("get Opportunities auto2 unknown {warehouse} --save {tmp}/b") == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/b"), "contact_id") == [("b",)]


def test_audit_fails_on_no_files_or_any_issue(run, tmp_path):
    assert run("audit {exports}") == 1
    (tmp_path / "good.csv").write_text("Id\r\n1\r\n")
    (tmp_path / "bad.csv").write_text("Id\r\n1,2\r\n")
    assert run("audit {tmp}/good.csv {exports}") == 0
    assert run("audit {tmp}/good.csv {tmp}/bad.csv {exports}") == 1


def test_report_parameters_are_cast_to_declared_types(run, store, capsys):
    seed_store(
        store,
        contacts=[{"contact_id": key, "phone": "1005550100"} for key in ("one", "two")],
    )
    assert run("report find_contact text=555 limit=1 {warehouse}") == 0
    stdout = capsys.readouterr().out
    assert "|one " in stdout and "|two " not in stdout
    assert (
        run(
            """sql "SELECT count(*) * 21 FROM crm_contacts WHERE phone = :p" p=1005550100 {warehouse}"""
        )
        == 0
    )
    assert "|42 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("report rank_tags order_by=nothing --warehouse {snapshot}", 2),
        ("report rank_tags colour=red --warehouse {snapshot}", 2),
        ("report find_contact --warehouse {snapshot}", 2),
        ("report rank_tags --warehouse {tmp}/nowhere", 1),
        ("query phone_quality {snapshot}", 0),
        ("refresh {pages} {exports} {warehouse} --dry-run", 0),
        ("extract-increments {pages} {exports} --since 2024-02-01", 0),
        ("refresh-contacts {pages} {warehouse}", 0),
        ("summarise threads --warehouse {tmp}/nowhere", 1),
        ("describe --warehouse {snapshot}", 0),
        ("smoke-check --warehouse {tmp}/nowhere", 1),
    ],
)
def test_exit_status(run, line, status):
    assert run(line) == status
