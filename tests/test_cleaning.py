"""Tests for the cleaning rules. All addresses, numbers and corrupted text are synthetic."""

from __future__ import annotations

import sys
import time
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlake.functions import text
from leadlake.model import Field, Kind
from leadlake.operators.cleaning import clean_columns, mask_pii_columns
from leadlake.sources import entities, pages
from tests import brute_force
from tests.support import (
    PULL_TIMES,
    at,
    make_df,
    page,
    make_pages_df,
    collect_rows,
    collect_tuples,
)

# For each field kind, maps raw JSON input to the expected cleaned value.
EXAMPLES = {
    Kind.TEXT: {
        r'"one\r\ntwo\tthree"': "one two three",
        r'"a\u0000b\u001fc"': "abc",
        r'"  wide \u00a0 gap\u2003"': "wide gap",
        r'"lone\u00a0space"': "lone\xa0space",
        r'"cafe\u0301 \ud83c\udf89"': "caf\xe9 \U0001f389",
        '" NULL "': None,
        '"nothing"': "nothing",
        '""': None,
        "true": "1",
        '"true"': "true",
        "12500000.50": "12500000.50",
        '"[1, 2]"': "[1, 2]",
        '["a", null, " ", "", "b"]': "a||b",
        '[false, 1e2, ["x", ["y"]], [], {"k": 1}]': '0|1e2|x|y||{"k":1}',
        r'{"z": 1.50, "a": null, "b": "1.50", "c": "\u00e9\ud83c\udf89"}': (
            '{"z":1.50,"a":null,"b":"1.50","c":"\xe9\U0001f389"}'
        ),
        "[]": None,
    },
    Kind.ID: {
        '"Ab-1_x"': "Ab-1_x",
        r'" a\"b 1"': "ab1",
        '"\xe97"': "\xe97",
        '"?!"': None,
        "7": "7",
        '"\N{HANGUL CHOSEONG KIYEOK} \N{HANGUL JUNGSEONG A}"': "\N{HANGUL SYLLABLE GA}",
    },
    Kind.EMAIL: {
        '" Pat@Example.TEST "': "pat@example.test",
        '"No-Address"': "no-address",
        r'"J\u030c@x"': "\u01f0@x",
    },
    Kind.PHONE: {
        '" +1 (100) 555-0123"': "+11005550123",
        '"tel:+1100"': "1100",
        "1005550123": "1005550123",
        '"+"': None,
    },
    Kind.FLAG: {
        '" Yes "': True,
        '"f"': False,
        "2": True,
        '"2"': None,
        "0.0": False,
        "null": None,
    },
    Kind.INTEGER: {
        '"-3.9"': -3,
        '" 2e0 "': 2,
        '"2e0000"': 2,
        '"0.9999999999999999999"': 0,
        '"-19.99999999999999999999e-1"': -1,
        '"+.25E3"': 250,
        '"5e-3"': 0,
        '"."': None,
        "true": 1,
        '"true"': None,
        '"1d"': None,
        '"1,500"': None,
        "2147483648": None,
    },
    Kind.MONEY: {"1500.99": Decimal(1500), '"12"': Decimal(12), "1e17": None},
    Kind.TIME: {
        '"2024-05-23T03:01:24.444999Z"': at("2024-05-23T03:01:24.444"),
        '"2024-03-10 02:30"': at("2024-03-10T02:30"),
        '"2024-01-01T00:30+05:30"': at("2023-12-31T19:00"),
        "1706767200557": at("2024-02-01T06:00"),
        '" 1706767200 "': at("2024-02-01T06:00"),
        "1706767200.9": at("2024-02-01T06:00"),
        '"1706767200.9"': None,
        "-1": at("1969-12-31T23:59:59"),
        "999999999999": None,
        '"now"': None,
        '"2024-1-5"': None,
        '"2023-02-30"': None,
    },
    Kind.DATE: {
        '"1952-07-21T23:30:00-05:00"': date(1952, 7, 21),
        '"1984"': None,
        '"0000-01-01"': None,
    },
}


@pytest.mark.parametrize("kind", EXAMPLES, ids=lambda kind: kind.name.lower())
def test_cleans_values_by_field_kind(spark, kind):
    records = ",".join(f'{{"raw": {raw_json}}}' for raw_json in EXAMPLES[kind])
    pages_df = make_pages_df(
        spark, page(1, "contacts", [], payload=f'{{"contacts": [{records}]}}')
    )
    cleaned_df = entities.clean_fields(
        pages_df, entities.CONTACTS, {Field("value", kind): "raw"}
    )
    values = [value for _, value in collect_tuples(cleaned_df, "record_no", "value")]
    assert dict(zip(EXAMPLES[kind], values, strict=True)) == EXAMPLES[kind]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*' \t\n\0"\\[{:,.-+eE01u', "\xa0", "\u1680", "\u0301", "true", "None"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=6).map(
    "".join
)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXTS
JSON = st.recursive(
    SCALARS, lambda x: st.lists(x) | st.dictionaries(TEXTS, x), max_leaves=4
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON, min_size=60, max_size=60))
def test_any_json_value_flattens_to_safe_text(spark, values):
    pages_df = make_pages_df(
        spark, page(1, "contacts", [{"raw": value} for value in values])
    )
    field = Field("value", cap=30)
    cleaned_df = entities.clean_fields(pages_df, entities.CONTACTS, {field: "raw"})
    flattened = [value for _, value in collect_tuples(cleaned_df, "record_no", "value")]
    assert flattened == [brute_force.clean_value(field, value) for value in values]
    assert not any(brute_force.find_cell_issues(value or "") for value in flattened)


def test_nfc_stable_characters_never_need_cleaning(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code < 0xE000
    )
    matches = F.regexp_extract_all("text", F.lit(text.NFC_STABLE_CHAR_PATTERN), 0)
    ((stable_chars,),) = collect_tuples(
        make_df(spark, "text string", [{"text": all_chars}]).select(matches)
    )
    composing_chars = {
        part for c in all_chars for part in unicodedata.normalize("NFD", c)[1:]
    }
    assert len(stable_chars) > 1000
    assert not [
        c
        for c in stable_chars
        if c in composing_chars or c.isspace() or unicodedata.combining(c)
    ]
    assert not [c for c in stable_chars if not unicodedata.is_normalized("NFC", c)]


def test_long_text_is_cleaned_without_truncation(spark):
    body = 'a "word"\\ 1.5, \U0001f600  ' * 40_000
    pages_df = make_pages_df(
        spark, page(1, "messages", [{"body": body}, {"body": "ok " * 200_000 + "."}])
    )
    cleaned = collect_tuples(entities.MESSAGES.records(pages_df), "record_no", "body")
    assert cleaned == [(0, body.replace("  ", " ").strip()), (1, "ok " * 200_000 + ".")]


def test_brackets_in_large_arrays_do_not_slow_down_flattening(spark):
    def time_flattening(item) -> float:
        pages_df = make_pages_df(
            spark, page(1, "contacts", [{"tags": [item] * 12_000}])
        )
        start = time.perf_counter()
        flattened_df = entities.clean_fields(
            pages_df, entities.CONTACTS, {Field("tags"): "tags"}
        )
        assert collect_tuples(flattened_df, "tags") == [
            ("|".join([brute_force.as_text(item)] * 12_000),)
        ]
        return time.perf_counter() - start

    baseline_seconds = time_flattening("list a")
    assert (
        max(time_flattening("list [a]"), time_flattening(["list a"]))
        < 3 * baseline_seconds + 5
    )


def test_column_functions_work_on_plain_text(spark):
    df = make_df(spark, "raw string", [{"raw": " A  b\n@C? "}])
    raw = F.col("raw")
    cleaned_df = df.select(
        text.clean_text(raw, collapse_spaces=False).alias("spaced"),
        text.truncate_text(text.clean_text(raw), 4).alias("capped"),
        text.clean_id(raw).alias("id"),
        text.clean_email(raw).alias("email"),
    )
    assert collect_tuples(cleaned_df) == [("A  b @C?", "A b", "AbC", "a b @c?")]


def test_columns_of_any_type_can_be_cleaned(spark):
    df = make_df(
        spark,
        "n int, tags array<string>, starred int, seen bigint, price double, place map<string, int>",
        [
            {
                "n": 1,
                "tags": ["a", None, " b"],
                "starred": 2,
                "seen": 1706767200557,
                "price": 9.755,
            }
        ],
    )
    fields = [
        Field("tags"),
        Field("place"),
        Field("starred", Kind.FLAG),
        Field("seen", Kind.TIME),
    ]
    cleaned_df = clean_columns(df, *fields, Field("price", Kind.MONEY), keep_cents=True)
    assert collect_tuples(cleaned_df) == [
        (1, "a|b", True, at("2024-02-01T06:00"), Decimal("9.76"), None)
    ]


def test_masks_pii_and_truncates_other_values(spark):
    row = {
        "email": "pat@example.test.example",
        "phone": "1234",
        "body": "\U0001f600" * 6,
    }
    df = make_df(
        spark,
        "email string, phone string, body string, city string",
        [row | {"city": "x" * 81}],
    )
    assert collect_tuples(mask_pii_columns(df)) == [
        ("pat@" + "*" * 12, "1234", "\U0001f600" * 4 + "**", "x" * 80 + "...")
    ]


def test_fallback_field_is_used_only_when_primary_is_empty(spark):
    records = [
        {
            "pipelineStageId": "",
            "stageId": "s1",
            "contact": {"id": "c1"},
            "dateAdded": "2024-01-02",
        },
        {
            "pipelineStageId": " ",
            "stageId": "s1",
            "createdAt": "junk",
            "dateAdded": "2024-01-02",
        },
        {"createdAt": 0, "dateAdded": "2024-01-02"},
    ]
    deals_df = entities.OPPORTUNITIES.records(
        make_pages_df(spark, page(1, "opportunities", records))
    )
    assert collect_tuples(
        deals_df, "record_no", "stage_id", "contact_id", "date_added_utc"
    ) == [
        (0, "s1", "c1", at("2024-01-02")),
        (1, None, None, None),
        (2, None, None, at("1970-01-01")),
    ]


def test_keep_cents_and_source_system_are_configurable(spark):
    entity = entities.OPPORTUNITIES.with_options(
        keep_cents=True, source_system="branch"
    )
    deals_df = entity.records(
        make_pages_df(spark, page(1, "opportunities", [{"monetaryValue": 10.25}]))
    )
    assert collect_tuples(deals_df, "monetary_value", "source_system") == [
        (Decimal("10.25"), "branch")
    ]


def test_reads_pages_from_partitioned_json_files(spark, tmp_path):
    folder = tmp_path / "entity=messages/pull=20240201T060000Z/location=L"
    folder /= "conversation=v1/contact=c1"
    folder.mkdir(parents=True)
    (folder / "17.json").write_text('{\n "messages": {"messages": [{"id": "m1"}]}\n}')
    (message,) = collect_rows(
        entities.MESSAGES.records(pages.read_page_files(spark, str(tmp_path)))
    )
    columns = (
        "page_id message_id conversation_id contact_id location_id extracted_at_utc"
    )
    assert [message[name] for name in columns.split()] == [
        17,
        "m1",
        "v1",
        "c1",
        "L",
        PULL_TIMES[0],
    ]
