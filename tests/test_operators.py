"""Tests comparing the generic operators with brute-force results on skewed, partitioned data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from leadlake import model
from leadlake.operators import itemsets, joins, merge, quantiles, ranking, selection
from leadlake.operators.components import connected_components
from leadlake.operators.replies import compute_reply_times
from leadlake.session import create_local_df, stage
from tests.support import NOW, ago, collect_rows, make_table_df, collect_tuples


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(cluster, rng, how):
    rows = [(rng.choice([0, None, 99, rng.randrange(40)]), n) for n in range(600)]
    df = create_local_df(cluster, rows, "key int, n int")
    lookup_df = create_local_df(
        cluster, [(key, "found") for key in (None, *range(20))], "key int, tag string"
    )
    joined_df = joins.join_skewed(df, lookup_df, "key", ["n"], how)
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(cluster):
    df = cluster.range(4_000).withColumn("key", F.least("id", F.lit(1)))
    joined_df = joins.join_skewed(df, cluster.range(2).toDF("key"), "key", ["id"])
    rows_per_partition = Counter(
        collect_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert rows_per_partition.total() == 4_000
    assert max(rows_per_partition.values()) < 1_000


@pytest.mark.parametrize(("size", "shuffles"), [(100, False), (101, True)])
def test_staged_lookup_is_broadcast_only_up_to_threshold(
    cluster, capsys, size, shuffles
):
    joined_df = joins.join_skewed(
        cluster.range(500), stage(cluster.range(size)), "id", ["id"]
    )
    joined_df.explain()
    assert ("_slice" in capsys.readouterr().out, joined_df.count()) == (shuffles, size)


def test_hot_keys_beyond_broadcast_limit_still_join(cluster, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 1)
    df = cluster.range(300).withColumn("key", F.floor(F.col("id") / 100))
    assert (
        joins.join_skewed(df, cluster.range(3).toDF("key"), "key", ["id"]).count()
        == 300
    )


def test_row_numbers_are_consecutive_across_partitions(cluster, rng):
    rows = [(rng.choice([5, 5, rng.randrange(100)]), n) for n in range(1_000)]
    numbered_df = ranking.add_row_numbers(
        create_local_df(cluster, rows, "score int, n int"),
        [F.desc("score"), "n"],
        "place",
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_tuples(numbered_df, "place", "score", "n") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


def test_percentiles_are_exact_across_blocks(cluster, rng):
    groups = {
        "small": [1, 2, 3, 4],
        None: [
            rng.choice([60, 60, rng.randrange(-50_000, 50_000)]) for _ in range(1_001)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    delays_df = create_local_df(
        cluster, [*rows, ("silent", None)], "name string, value long"
    )
    percentiles_df = (
        quantiles.compute_cumulative_counts(delays_df, "value", ["name"])
        .groupBy("name")
        .agg(
            quantiles.median("value"),
            *(quantiles.percentile("value", p) for p in (50, 90, 99)),
        )
    )
    sorted_values = sorted(groups[None])
    assert collect_tuples(percentiles_df) == [
        (
            None,
            statistics.median(sorted_values),
            sorted_values[500],
            sorted_values[900],
            sorted_values[990],
        ),
        ("silent", None, None, None, None),
        ("small", 2.5, 3, 4, 4),
    ]


def test_reply_times_match_brute_force_on_skewed_conversations(cluster, rng):
    rows = [
        (
            str(rng.choice([0, rng.randrange(300)])),
            rng.random() < 0.3,
            ago(seconds=rng.randrange(12) * 90),
        )
        for _ in range(2_500)
    ]
    times_by_conversation = defaultdict(lambda: {True: [], False: []})
    for conversation_id, is_inbound, sent_at in rows:
        times_by_conversation[conversation_id][is_inbound].append(sent_at)
    expected = [
        (
            key,
            min(inbound),
            min((t for t in outbound if t > min(inbound)), default=None),
            max(inbound),
            max(outbound, default=None),
        )
        for key, (inbound, outbound) in (
            (key, times.values()) for key, times in times_by_conversation.items()
        )
        if inbound
    ]
    schema = "conversation_id string, inbound boolean, sent_utc timestamp"
    assert collect_tuples(
        compute_reply_times(create_local_df(cluster, rows, schema))
    ) == sorted(expected)


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(1_000, n) for n in range(900, 960)]
    edges_df = create_local_df(
        spark, [*chain, *star, (70, 71), (71, 70), (80, 80)], "a int, b int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(connected_components(edges_df).rows):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(41)),
        [70, 71],
        [*range(900, 960), 1_000],
    ]


def count_itemsets(baskets: list[list[str]], sizes) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for n in sizes
        for itemset in combinations(sorted(basket), n)
    )


@pytest.mark.parametrize(
    "most_inline", [256, 2], ids=["items in the plan", "items joined"]
)
def test_frequent_itemsets_match_brute_force(spark, rng, monkeypatch, most_inline):
    monkeypatch.setattr(itemsets, "MOST_INLINE_ITEMS", most_inline)
    baskets = [
        rng.sample("abcdef", rng.randint(1, 4)) + [f"rare{n}"] for n in range(100)
    ]
    baskets_df = create_local_df(
        spark, [(b, 2) for b in [*baskets, [], None]], "items array<string>, w long"
    )
    counts = count_itemsets(baskets, range(2, 6))
    expected = sorted((list(items), n, 2 * n) for items, n in counts.items() if n >= 7)
    assert (
        collect_tuples(itemsets.find_frequent_itemsets(baskets_df, 0.07, ["w"]))
        == expected
    )


def test_top_pairs_are_found_when_most_frequent_items_rarely_cooccur(spark):
    baskets = [[f"loner{n}"] for n in range(20) for _ in range(30)]
    baskets += [["x", "y", "z"]] * 5 + [["x", "y"], ["loner1", "loner2"]]
    baskets_df = create_local_df(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    assert collect_tuples(itemsets.find_top_pairs(baskets_df, 2)) == [
        (1, "x", "y", 6),
        (2, "x", "z", 5),
    ]


def test_top_pairs_avoids_combinatorial_explosion_on_large_basket(spark):
    baskets = [["a", "b", "c"]] * 3 + [[f"tag{n}" for n in range(50_000)]]
    baskets_df = create_local_df(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    assert collect_tuples(itemsets.find_top_pairs(baskets_df, 2)) == [
        (1, "a", "b", 3),
        (2, "a", "c", 3),
    ]


def test_upsert_replaces_entire_row_with_first_record_per_key(spark):
    target_df = create_local_df(spark, [(1, "old"), (3, "same")], "id int, text string")
    updates = [(1, "later", 9), (1, None, 2), (2, "new", 5)]
    updates = create_local_df(spark, updates, "id int, text string, n int")
    batch = stage(merge.first_per_key(updates, "id", ["n"]))
    outcomes_df = merge.classify_upserts(
        batch, merge.find_existing_keys(batch, target_df, "id"), "id"
    ).rows
    merged_df = merge.upsert(target_df, batch, "id").join(outcomes_df, "id", "left")
    merged_df = merged_df.fillna(merge.KEPT, "outcome")
    assert collect_tuples(merged_df) == [
        (1, None, "replaced"),
        (2, "new", "inserted"),
        (3, "same", "kept"),
    ]
    assert collect_tuples(merge.filter_new_rows(batch, target_df, "id")) == [
        (2, "new", 5)
    ]


def test_keyset_pagination_has_no_gaps_or_duplicates(spark):
    rows = [(f"c{n:02d}", ago(days=n % 3)) for n in range(10)]
    df = create_local_df(
        spark, [*rows, ("undated", None)], "id string, added timestamp"
    )
    seen, cursor = [], None
    while batch := collect_rows(
        selection.paginate_by_keyset(df, "added", "id", cursor, 4, page_size=3)
    ):
        assert [row["page_no"] for row in batch] == [1, 1, 1, 2][: len(batch)]
        seen += [(row["id"], row["added"]) for row in batch]
        cursor = (batch[-1]["added"], batch[-1]["id"])
    assert seen == sorted(rows, key=lambda row: row[::-1])


def test_appointment_window_bounds_are_inclusive(spark):
    start_times = [NOW, ago(days=100), ago(days=100, seconds=1), ago(seconds=-1)]
    rows = [
        {"calendar_id": "a", "start_time_utc": start_time} for start_time in start_times
    ]
    rows += [
        {"calendar_id": calendar_id, "start_time_utc": NOW}
        for calendar_id in ("b", None)
    ]
    appointments_df = make_table_df(spark, model.APPOINTMENTS, rows)
    recent_df = selection.filter_recent_appointments(appointments_df, 100, ["a"], NOW)
    assert collect_tuples(recent_df, "appointment_id") == [("auto0",), ("auto1",)]
