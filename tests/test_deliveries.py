"""Tests for saved reports, audit findings, snapshots, audiences and the reply model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlake import model
from leadlake.jobs import quality, reporting, tags
from leadlake.jobs.propensity import ReplyModel
from leadlake.sources import shards
from tests.brute_force import ExpectedResults
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    seed_store,
    make_df,
    collect_rows,
    make_table_df,
    collect_tuples,
    make_warehouse,
)


def test_executive_report_runs_by_number_and_rerun_overwrites_output(spark, tmp_path):
    for num_contacts in (3, 1):
        warehouse = make_warehouse(spark, contacts=[{}] * num_contacts)
        summary_df = reporting.write_executive_reports(
            warehouse, str(tmp_path), [], only=18
        )
        timed_df = summary_df.filter(F.col("seconds") > 0)
        assert collect_tuples(timed_df, "report", "row_count") == [("phone_quality", 1)]
        assert collect_tuples(
            reporting.read_report(spark, str(tmp_path), "phone_quality"), "total"
        ) == [(num_contacts,)]
    with pytest.raises(ValueError, match="1 to 20"):
        reporting.write_executive_reports(warehouse, str(tmp_path), [], only=21)


def test_audit_writes_all_four_finding_types(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    files_df = shards.read_shard_table(spark, f"{folder}/csv_shards.parquet")
    quality.audit_files(files_df, str(tmp_path))
    expected = ExpectedResults(folder)
    for kind, findings in {
        "bytes": expected.audit_file_bytes(),
        "rows": expected.audit_shard_rows(),
        "fields": expected.audit_shard_fields(),
        "long_cells": expected.audit_long_fields(),
    }.items():
        assert_same_rows(
            collect_rows(reporting.read_report(spark, str(tmp_path), kind)),
            list(findings),
        )


def test_snapshot_is_isolated_from_later_loads(spark, store):
    seed_store(store, contacts=[{}])
    snapshot = store.snapshot()
    assert snapshot.contacts.count() == 1
    store.table(model.CONTACTS).replace(make_table_df(spark, model.CONTACTS, [{}] * 5))
    assert (snapshot.contacts.count(), store.snapshot().contacts.count()) == (1, 5)


def test_audience_uses_stored_bridge_table_and_excluded_tags_take_precedence(
    spark, store, tmp_path
):
    stale_contacts = [
        {"contact_id": k, "date_updated_utc": ago(days=100), "tag_list": "x"}
        for k in "abc"
    ]
    seed_store(store, contacts=[*stale_contacts, {"contact_id": "d"}])
    contact_tags = [
        {"contact_id": key, "tag_slug": tag}
        for key, tag in ("ay", "ax", "bx", "bz", "dx")
    ]
    store.table(model.CONTACT_TAGS).replace(
        make_table_df(spark, model.CONTACT_TAGS, contact_tags)
    )
    folder = str(tmp_path / "campaign")
    audience_df = tags.build_reengagement_audience(
        store, folder, [" X", "y", "z"], ["Z"], as_of=NOW
    )
    assert collect_tuples(
        audience_df, "contact_id", "decay_bucket", "matched_tags"
    ) == [("a", "Cold", "x|y")]
    assert collect_tuples(reporting.read_report(spark, folder, "owners")) == [(None, 1)]


def test_saved_model_scores_new_leads_and_reports_strongest_tags(spark, tmp_path):
    schema = "contact_id string, tag_list string, lead_source string, engaged boolean"
    training_rows = [{"tag_list": "keen", "engaged": n < 45} for n in range(50)]
    training_rows += [{"tag_list": "cold", "engaged": n < 5} for n in range(50)]
    ReplyModel.fit(make_df(spark, schema, training_rows)).save(str(tmp_path))
    loaded_model = ReplyModel.load(spark, str(tmp_path))
    assert collect_tuples(loaded_model.strongest_tags(), "effect", "tag_slug") == [
        ("lowers", "cold"),
        ("raises", "keen"),
    ]

    leads = {"a": "keen", "b": " KEEN |unheard of", "c": None, "d": "cold"}
    leads_df = make_df(
        spark,
        schema,
        [{"contact_id": key, "tag_list": tags} for key, tags in leads.items()],
    )
    a, b, c, d = (score for _, score in collect_tuples(loaded_model.score(leads_df)))
    assert 1 > a == b > 0.7 > c > 0.3 > d > 0


def test_model_fits_high_cardinality_tags_and_scores_every_lead(spark):
    # Each tag is on two contacts, who either both replied or both did not.
    contacts_df = spark.range(120_000).select(
        F.col("id").cast("string").alias("contact_id"),
        F.floor(F.col("id") / 2).cast("string").alias("tag_list"),
        F.lit("web").alias("lead_source"),
        (F.col("id") % 4 < 2).alias("engaged"),
    )
    fitted = ReplyModel.fit(contacts_df)
    assert fitted.weights.count() == 60_002
    is_correct = F.col("engaged") == (F.col("reply_probability") > 0.5)
    assert fitted.score(contacts_df, "engaged").filter(is_correct).count() == 120_000
