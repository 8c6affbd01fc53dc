"""Tests for loading catalogue tables and extracting contacts' custom field values."""

from __future__ import annotations

from leadlake import model
from leadlake.jobs import catalogues
from leadlake.plans import lookups
from tests.support import (
    PULL_TIMES,
    make_csv,
    files_of,
    page,
    make_pages_df,
    shard,
    collect_tuples,
)


def test_load_is_idempotent_and_both_tables_are_queryable(spark, store):
    fields = [{"model": "Contact"}, {"model": "opportunity"}, {"location_id": None}]
    files_df = files_of(
        spark,
        shard("CustomFields_part_1.csv", make_csv(model.CUSTOM_FIELDS, *fields)),
        shard("Tags_part_1.csv", make_csv(model.TAGS, {"tag_id": "t" * 300})),
    )
    assert [catalogues.load_catalogues(files_df, store).count() for _ in range(2)] == [
        3,
        3,
    ]
    assert collect_tuples(spark.sql("SELECT length(tag_id) FROM crm_tags")) == [(300,)]
    snapshot = store.snapshot()
    results = [
        lookups.search_custom_fields(snapshot, "x", kind) for kind in ("contact", None)
    ]
    assert [df.count() for df in results] == [1, 2]


def test_custom_field_values_use_first_record_of_latest_pull_per_contact(spark, store):
    def make_contact(contact_id: str, *custom_fields) -> dict:
        return {"id": contact_id, "customFields": list(custom_fields)}

    stale = {"id": "f1", "value": "old"}
    values = [
        7,
        {"value": 1},
        {"id": " f1 ", "value": ["a", True]},
        stale,
        {"id": "F1"},
    ]
    pages_df = make_pages_df(
        spark,
        page(
            1,
            "customFields",
            [{"id": "f1", "name": "First"}, {"id": "f1", "name": "Second"}],
        ),
        page(
            2,
            "contacts",
            [make_contact("a", *values), make_contact("a", stale), make_contact("b")],
            PULL_TIMES[1],
        ),
        page(
            3,
            "contacts",
            [
                make_contact("a", stale),
                make_contact("b", stale),
                make_contact("", stale),
            ],
        ),
    )
    result_df = catalogues.build_custom_field_values(pages_df, store)
    assert collect_tuples(
        result_df, "contact_id", "custom_field_id", "field_value", "field_name"
    ) == [
        ("a", "F1", None, None),
        ("a", "f1", "a|1", "First"),
    ]
