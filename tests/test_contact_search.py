"""Search cost scales with the number of matches, not near-matches. All contacts are synthetic."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import functions as F

from leadlake import WarehouseStore, model
from leadlake.jobs.matching import match_unlinked_conversations
from leadlake.session import create_local_df
from leadlake.sources import lookup
from leadlake.summaries import contacts
from leadlake.summaries.contacts import ContactIndex
from tests.support import seed_store, make_table_df, collect_tuples


def build_index(store: WarehouseStore, contact_rows: list[dict]) -> ContactIndex:
    seed_store(store, contacts=contact_rows)
    index = ContactIndex(store)
    index.refresh()
    return index


def search(index: ContactIndex, *texts: str) -> list[tuple]:
    queries_df = create_local_df(
        index.source.spark, [(text,) for text in texts], "search_text string"
    )
    return collect_tuples(
        index.search(queries_df), "search_text", "matches", "contact_id"
    )


def test_short_query_does_not_fetch_partial_matches(store):
    partial_matches = [
        {"contact_id": f"c{n}", "phone": f"+1064{n:03d}96411"} for n in range(200, 400)
    ]
    index = build_index(
        store, [*partial_matches, {"contact_id": "short", "phone": "+106411"}]
    )
    with mock.patch.object(index.stored, "find", wraps=index.stored.find) as find_spy:
        assert search(index, "+106411") == [("+106411", 1, "short")]
    assert find_spy.call_args.args[0].count() == 1


def test_matching_stages_only_matched_contacts_and_output_columns(store, tmp_path):
    contact_rows = [
        {"contact_id": f"c{n}", "full_name": f"Hapo {n} Posk"} for n in range(120)
    ]
    contact_rows.append(
        {"contact_id": "own", "full_name": "Ysk Haposk", "city": "Traleton"}
    )
    seed_store(store, contacts=contact_rows, conversations=[{"contact_name": "Haposk"}])
    with mock.patch.object(contacts, "stage", wraps=contacts.stage) as stage_spy:
        result_df = match_unlinked_conversations(store, str(tmp_path / "candidates"))
    assert collect_tuples(result_df, "matches", "contact_id") == [(1, "own")]
    staged_dfs = [call.args[0] for call in stage_spy.call_args_list]
    assert [df.count() for df in staged_dfs if "full_name" in df.columns] == [1, 1]
    assert not any("city" in df.columns for df in staged_dfs)


def test_indexing_alternate_suffixes_finds_all_substrings_without_false_positives(
    store,
):
    names = [
        "abcdefgh",
        "xbcdefg",
        "aab",
        "ab",
        "z\xf6\xeb li",
        "\u738b\u82b3",
        "a\x03b\tc",
    ]
    names += ["q", "", "velmar.quorra@example.test", "ysk.quorra@example.test"]
    index = build_index(
        store, [{"contact_id": f"c{name}", "full_name": name} for name in names]
    )
    postings_df = index.postings.read().filter(
        F.col("card_no") == F.hash(F.lit("cabcdefgh"))
    )
    assert [len(suffix) for (suffix,) in collect_tuples(postings_df, "suffix")] == [
        1,
        9,
        7,
        5,
        3,
    ]

    substrings = {
        name[a : b + 1].strip()
        for name in names
        for b in range(len(name))
        for a in range(b + 1)
    }
    queries_df = create_local_df(
        store.spark, [(query,) for query in substrings], "search_text string"
    )
    with mock.patch.object(
        index, "_current_cards", wraps=index._current_cards
    ) as fetch_spy:
        actual = collect_tuples(
            index.search(queries_df, len(names)), "search_text", "full_name"
        )
    assert actual == sorted(
        (query, name) for query in substrings for name in names if query in name
    )
    fetched_df = fetch_spy.call_args.args[0].filter(
        F.length("needle") <= contacts.SUFFIX_LENGTH
    )
    short_queries = [
        query for query in substrings if len(query) <= contacts.SUFFIX_LENGTH
    ]
    assert fetched_df.count() == sum(
        query in name + contacts.PADDING for query in short_queries for name in names
    )


def test_rebuild_does_not_generate_suffixes_just_to_count_them(spark, store):
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    ) as count_spy:
        build_index(store, [{"full_name": "Ann Velmar"}])
    assert not any(
        "suffix" in call.args[0].columns for call in count_spy.call_args_list
    )


def test_matching_deduplicates_contacts_and_ignores_nulls(store, tmp_path):
    ann = {"contact_id": "ann", "full_name": "Ann Velmar"}
    contact_rows = [
        ann,
        ann,
        ann | {"contact_id": None},
        {"contact_id": "blank", "email": ""},
        {},
    ]
    conversations = [
        {"conversation_id": "linked", "contact_id": "ann", "contact_name": "Ann"},
        {"conversation_id": "lost", "contact_id": "gone", "contact_name": "nn V"},
        {"conversation_id": "unknown", "contact_name": " ", "contact_phone": "5"},
    ]
    seed_store(store, contacts=contact_rows, conversations=conversations)
    result_df = match_unlinked_conversations(store, str(tmp_path / "candidates"))
    expected = [("lost", 1, "ann"), ("unknown", 0, None)]
    assert (
        collect_tuples(result_df, "conversation_id", "matches", "contact_id")
        == expected
    )


def test_contacts_with_hash_collision_remain_distinct(spark, store):
    ids_df = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    by_hash_df = ids_df.groupBy(F.hash("id")).agg(
        F.min("id").alias("one"), F.max("id").alias("other")
    )
    _, first_id, second_id = by_hash_df.filter("one != other").first()
    names = {first_id: "Ann Velmar", second_id: "Ysk Velmar"}
    index = build_index(
        store, [{"contact_id": key, "full_name": names[key]} for key in names]
    )
    updates = [{"contact_id": first_id, "full_name": "Quorra Velmar"}]
    index.source.upsert(make_table_df(spark, model.CONTACTS, updates), "contact_id")
    index.refresh()
    assert search(index, "ann", "quorra", "velmar", "ysk") == [
        ("ann", 0, None),
        ("quorra", 1, first_id),
        ("velmar", 2, first_id),
        ("velmar", 2, second_id),
        ("ysk", 1, second_id),
    ]


def test_prefixes_are_found_across_row_groups_files_and_batches(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(lookup.ROWS_PER_ROW_GROUP_SETTING, 7)
    monkeypatch.setattr(lookup, "GROUPS_PER_FILE", 3)
    monkeypatch.setattr(lookup, "SLICES_PER_TASK", 40)
    keys = ["a", "ab", "abc", "\xe9", "￿", "\U0001f600"] * 9 + ["ab"] * 70 + ["b", "zz"]
    rows = [(key, number) for number, key in enumerate(keys)]
    table = lookup.PrefixTable(session, str(tmp_path), "key string, number int")
    table.replace(create_local_df(session, [], table.schema))
    for batch in (rows[:10], rows[10:]):
        table.append(create_local_df(session, batch, table.schema))

    prefixes = [*set(keys), "", "0", "aa", "abcd", "z", "\U0010ffff"]
    spans_df = table.locate(
        create_local_df(session, [(prefix,) for prefix in prefixes], "prefix string")
    )
    expected = [
        (prefix, number)
        for prefix in prefixes
        for key, number in rows
        if key.startswith(prefix)
    ]
    assert collect_tuples(table.values(spans_df, rows_per_slice=4)) == sorted(expected)
    assert spans_df.filter("prefix = 'ab'").count() > 4
