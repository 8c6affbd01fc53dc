"""Compare every built-in query with an independent reference implementation.

Each query runs on realistic data, adversarial data and empty tables.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadlake.plans.catalogue import REPORTS, sort_for_display
from leadlake.queries import discover_queries, has_duckdb_sql, load_duckdb_sql
from tests.brute_force import ExpectedResults
from tests.hostile import write_adversarial_snapshot, write_snapshot
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = discover_queries()
WITH_SQL = [name for name in QUERIES if has_duckdb_sql(name)]
WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(ExpectedResults, name)]
WITH_OWN_TEST = [
    "approx_heatmap_reach",
    "approx_response_percentiles",
    "load_catalogues",
    "raw_pages_to_funnel",
    "reply_propensity",
]


@pytest.fixture(scope="module")
def folder(request, spark, data_root, tmp_path_factory) -> Path:
    if request.param not in ("hostile", "empty"):
        return data_root / request.param
    path = tmp_path_factory.mktemp(request.param, numbered=False)
    (
        write_adversarial_snapshot(path)
        if request.param == "hostile"
        else write_snapshot(path, {})
    )
    return path


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    names = [
        c.params["name"]
        for c in callspecs
        if c and c.params.get("folder") == folder.name
    ]
    pool = ThreadPoolExecutor(5)

    def run_query(name: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, str(folder)))

    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name) -> list[dict]:
    return runs[name].result()


def query(*names: str):
    return pytest.mark.parametrize("name", names)


@query(*WITH_BRUTE_FORCE)
def test_matches_brute_force(folder, name, result):
    assert_same_rows(result, list(getattr(ExpectedResults(folder), name)()))


@query(*(name for name in REPORTS if name in QUERIES))
def test_display_sort_columns_exist_in_report(spark, name, result):
    for row in result[:1]:
        sort_for_display(
            name, spark.range(0).select(*(F.lit(0).alias(column) for column in row))
        )


@query("load_catalogues")
def test_catalogues_round_trip_through_files(folder, result):
    column_mapping = {"custom_field_id": "row_id", "field_name": "display_name"}
    column_mapping |= {"tag_id": "row_id", "tag_name": "display_name"}
    tables = {
        "custom_fields": ExpectedResults(folder).field_definitions().values(),
        "tags": run_sql(
            folder,
            f"SELECT * EXCLUDE usage_rank FROM ({load_duckdb_sql('build_tag_taxonomy')})",
        ),
    }
    expected = [
        dict.fromkeys(result[0] if result else [])
        | {column_mapping.get(name, name): value for name, value in row.items()}
        | {"table_name": table}
        for table, rows in tables.items()
        for row in rows
    ]
    assert_same_rows(result, expected)


@query("raw_pages_to_funnel")
def test_funnel_from_raw_pages_matches_funnel_from_deduplicated_records(
    folder, result, tmp_path
):
    tables = ExpectedResults(folder).tables_from_pages()
    write_snapshot(tmp_path, {table.name: rows for table, rows in tables.items()})
    assert_same_rows(result, run_sql(tmp_path, load_duckdb_sql("daily_lead_funnel")))


@query("approx_heatmap_reach")
def test_approx_reach_is_within_tolerance_of_exact_reach(folder, result):
    exact = run_sql(
        folder,
        """SELECT direction, dayofweek(date_added_utc) + 1 AS day, hour(date_added_utc) AS hour,
                  count(*), count(DISTINCT conversation_id), count(DISTINCT contact_id)
           FROM crm_messages WHERE direction IS NOT NULL AND date_added_utc IS NOT NULL
           GROUP BY direction, ROLLUP (day, hour)""",
    )
    exact, estimated = (
        {tuple(row.values())[:3]: tuple(row.values())[3:] for row in rows}
        for rows in (exact, result)
    )
    assert len(result) == len(exact)
    for group_key, (message_count, *distinct_counts) in exact.items():
        assert estimated[group_key][0] == message_count
        assert list(estimated[group_key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@query("approx_response_percentiles")
def test_approx_percentiles_are_observed_values_within_rank_tolerance(folder, result):
    monthly_delays = run_sql(
        folder,
        f"""SELECT date_trunc('month', first_inbound_utc)::DATE AS month,
                   list(response_seconds ORDER BY response_seconds) AS delays
            FROM ({load_duckdb_sql("response_times")}) WHERE response_seconds IS NOT NULL
            GROUP BY ROLLUP (month) HAVING count(*) > 0""",
    )
    monthly_delays = {row["month"]: row["delays"] for row in monthly_delays}
    assert len(result) == len(monthly_delays)
    for row in result:
        delays = monthly_delays[row["month_start"]]
        assert row["answered"] == len(delays)
        for percentile in (50, 90, 99):
            target_rank, tolerance = (
                len(delays) * percentile / 100,
                0.005 * len(delays) + 1,
            )
            candidates = [
                d
                for rank, d in enumerate(delays, start=1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_seconds"] in candidates


@query("reply_propensity")
def test_reply_propensity_generalizes_to_holdout_leads(folder, result):
    outcomes = run_sql(
        folder,
        f"""SELECT contact_id, engaged FROM ({load_duckdb_sql("contact_outcomes")})
            WHERE date_added_utc >= '2024-01-01 06:30:00+00'""",
    )
    scores_by_label = {True: [], False: []}
    for row in result:
        scores_by_label[row["engaged"]].append(row.pop("reply_probability"))
    assert_same_rows(result, outcomes)
    positives = scores_by_label[True]
    negatives = sorted(scores_by_label[False])
    assert all(0 <= score <= 1 for score in positives + negatives)
    if folder.name in ("sf0.01", "sf0.1"):
        twice_u_statistic = sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        assert twice_u_statistic / 2 / len(positives) / len(negatives) >= (
            0.7 if len(result) >= 3_000 else 0.6
        )
        assert abs(sum(positives + negatives) - len(positives)) / len(result) <= 0.08
