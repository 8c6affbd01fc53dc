"""Tests for edge cases and parameter handling in views and reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlake.plans import (
    adhoc,
    agents,
    deals,
    funnel,
    lookups,
    messaging,
    profiles,
    responses,
    tags,
    views,
)
from tests.support import NOW, ago, at, collect_rows, collect_tuples, make_warehouse

THREAD = {"conversation_id": "v", "contact_id": "c"}
SAME_NAME_USERS = [
    {"user_id": "u1", "full_name": "Sam"},
    {"user_id": "u2", "full_name": "Sam"},
]


def message(direction: str, timestamp, **overrides) -> dict:
    return {
        "conversation_id": "v",
        "direction": direction,
        "date_added_utc": timestamp,
        **overrides,
    }


def test_response_times_counts_second_boundaries_and_distribution_counts_elapsed_seconds(
    spark,
):
    inbound_at = at("2024-01-30T00:00:00.900")
    outbound_at = at("2024-01-30T00:01:00.100")
    warehouse = make_warehouse(
        spark,
        conversations=[THREAD],
        messages=[message("inbound", inbound_at), message("outbound", outbound_at)],
    )
    assert collect_tuples(
        views.response_times(warehouse), "response_seconds", "response_bucket"
    ) == [(60, "<5min")]
    nonempty_buckets_df = responses.response_distribution(warehouse).filter(
        F.col("convs") > 0
    )
    assert collect_tuples(nonempty_buckets_df, "response_bucket", "p50_seconds") == [
        ("<1min", 59)
    ]


def test_simultaneous_outbound_is_not_a_reply_but_clears_awaiting_reply(spark):
    messages = [
        message(direction, ago(hours=1)) for direction in ("inbound", "outbound")
    ]
    warehouse = make_warehouse(spark, conversations=[THREAD], messages=messages)
    assert collect_tuples(views.response_times(warehouse), "response_bucket") == [
        ("no_reply",)
    ]
    assert collect_tuples(responses.awaiting_reply(warehouse)) == []


def test_wins_without_close_time_count_in_source_roi_but_not_in_funnel(spark):
    warehouse = make_warehouse(
        spark,
        contacts=[{"contact_id": "c", "date_added_utc": NOW}],
        opportunities=[
            {"contact_id": "c", "opp_status": status} for status in ("won", "WON")
        ],
    )
    assert collect_tuples(
        views.daily_lead_funnel(warehouse), "lead_source", "opps_won"
    ) == [("(unknown)", 0)]
    assert collect_tuples(
        views.lead_source_roi(warehouse), "opps_won", "win_rate_pct"
    ) == [(2, 200.0)]


def test_cohorts_start_on_sunday_and_count_replies_before_lead_creation(spark):
    saturday = at("2024-01-06T23:59")
    sunday = at("2024-01-07T00:00")
    warehouse = make_warehouse(
        spark,
        contacts=[
            {"date_added_utc": saturday},
            {"contact_id": "c", "date_added_utc": sunday},
        ],
        conversations=[THREAD],
        messages=[message("inbound", at("2023-06-01"), contact_id="auto0")],
    )
    assert collect_tuples(
        views.funnel_cohorts(warehouse), "lead_week", "engaged_7d"
    ) == [
        (date(2023, 12, 31), 0),
        (date(2024, 1, 7), 1),
    ]


def test_null_status_deal_adds_to_open_value_but_not_open_count(spark):
    deal = {"assigned_to_user_id": "u", "monetary_value": Decimal(10)}
    warehouse = make_warehouse(spark, opportunities=[deal])
    assert collect_tuples(
        views.agent_leaderboard(warehouse), "value_open", "reply_rate_pct"
    ) == [(10, 0.0)]
    assert collect_tuples(deals.board_overview(warehouse), "opps", "open_opps") == [
        (1, 0)
    ]


def test_decay_bucket_upper_bounds_are_inclusive(spark):
    buckets = {-1: "Hot", 7: "Hot", 8: "Warm", 30: "Warm", 31: "Cooling", 90: "Cooling"}
    buckets |= {91: "Cold", 180: "Cold", 181: "Dormant"}
    warehouse = make_warehouse(
        spark, contacts=[{}, *({"date_updated_utc": ago(days=n)} for n in buckets)]
    )
    actual = collect_tuples(
        views.activity_decay(warehouse), "days_since_activity", "decay_bucket"
    )
    assert actual == [(None, "NoActivity"), *buckets.items()]


def test_reply_rate_rounds_half_up(spark):
    contacts = [{"contact_id": f"c{n}", "tag_list": " List A "} for n in range(32)]
    warehouse = make_warehouse(
        spark,
        contacts=contacts,
        conversations=[THREAD | {"contact_id": "c0"}],
        messages=[message("Inbound", None)],
    )
    assert collect_tuples(tags.reply_rate_by_tag(warehouse, ["LIST A"]), "eng_pct") == [
        (3.13,)
    ]


def make_tagged_contacts(**tag_lists: str | None) -> list[dict]:
    return [
        {"contact_id": key, "tag_list": tag_list} for key, tag_list in tag_lists.items()
    ]


def test_tag_engagement_counts_contact_once_per_tag_with_all_wins(spark):
    won_deal = {
        "contact_id": "c",
        "opp_status": "WON",
        "monetary_value": Decimal("7.50"),
    }
    warehouse = make_warehouse(
        spark,
        contacts=make_tagged_contacts(c="A|a| b", d="b||", e=None),
        conversations=[THREAD],
        messages=[message("inbound", None)] * 2,
        opportunities=[
            won_deal,
            won_deal,
            {"contact_id": "d", "monetary_value": Decimal(99)},
        ],
    )
    assert collect_tuples(views.tag_engagement(warehouse)) == [
        ("a", 1, 1, 1, 2, 15, 100.0, 200.0),
        ("b", 2, 1, 2, 2, 15, 50.0, 100.0),
    ]


def test_heatmap_keeps_raw_directions_and_null_types_but_drops_null_time_or_direction(
    spark,
):
    valid_messages = [
        message("inbound", NOW, contact_id="c"),
        message("inbound", NOW),
        message("IN", NOW),
    ]
    warehouse = make_warehouse(
        spark, messages=[*valid_messages, message("inbound", None), message(None, NOW)]
    )
    assert collect_tuples(views.message_heatmap(warehouse)) == [
        ("IN", 4, 6, None, 1, 1, 0),
        ("inbound", 4, 6, None, 2, 1, 1),
    ]


def test_hourly_total_includes_all_types_when_filtered_by_type(spark):
    messages = [
        message("outbound", NOW, message_type=msg_type)
        for msg_type in ("sms", "SMS", "email", None)
    ]
    totals_df = messaging.hourly_message_totals(
        make_warehouse(spark, messages=messages), message_type="Sms"
    )
    assert collect_tuples(totals_df) == [(6, "SMS", 2, 4)]


def test_deal_health_labels_orphans_and_breaks_ties_with_nulls_first(spark):
    deal_rows = [
        ("b", "s", "open"),
        ("b", "s", "open"),
        ("b", "gone", ""),
        (None, None, "won"),
    ]
    warehouse = make_warehouse(
        spark,
        opportunities=[
            dict(zip(("board_id", "stage_id", "opp_status"), row)) for row in deal_rows
        ],
        boards=[{"board_id": "b", "board_name": "Buy"}],
        stages=[{"stage_id": "s", "stage_name": "New"}],
    )
    assert collect_tuples(deals.deal_health(warehouse, fullest=2)) == [
        ("stage", None, None, "?", "(unknown stage)", 1, 1),
        ("stage", "b", "s", "Buy", "New", 2, 3),
        ("status", None, "won", "(unknown pipeline)", None, 1, 1),
        ("status", "b", "(empty)", "Buy", None, 1, 3),
        ("status", "b", "open", "Buy", None, 2, 3),
    ]


def test_wins_ledger_falls_back_to_creation_time_and_sorts_nulls_last(spark):
    won_deal = {"opp_status": "Won", "assigned_to_user_id": "u1"}
    warehouse = make_warehouse(
        spark,
        opportunities=[
            won_deal | {"assigned_to_user_id": "gone"},
            won_deal
            | {"date_added_utc": at("2024-01-29T23:59"), "date_closed_utc": NOW},
            won_deal | {"date_added_utc": NOW},
            {"opp_status": "lost", "date_closed_utc": NOW},
        ],
        users=SAME_NAME_USERS,
    )
    ledger_df = deals.wins_ledger(warehouse)
    assert collect_tuples(
        ledger_df, "ledger_no", "opportunity_id", "agent", "days_to_close"
    ) == [
        (1, "auto1", "Sam", 2),
        (2, "auto2", "Sam", None),
        (3, "auto0", None, None),
    ]


def test_agent_throughput_groups_by_name_and_includes_window_start(spark):
    owners = {"v": "u1", "w": "u2", "x": "gone"}
    warehouse = make_warehouse(
        spark,
        contacts=[
            {"contact_id": key, "assigned_to_user_id": user}
            for key, user in owners.items()
        ],
        conversations=[{"conversation_id": key, "contact_id": key} for key in owners],
        messages=[
            *(message("outbound", ago(days=7), conversation_id=key) for key in owners),
            message("outbound", ago(days=7, seconds=1)),
            message("inbound", NOW),
        ],
        users=SAME_NAME_USERS,
    )
    assert collect_tuples(agents.agent_throughput(warehouse)) == [
        (1, "Sam", 2, 2, 1, 0.3)
    ]


def test_stale_leads_groups_unknown_owners_and_breaks_ties_with_nulls_first(spark):
    leads = [
        ("u1", 91),
        ("u2", 181),
        ("gone", 91),
        ("lost", 180),
        ("lost", 90),
        ("", 200),
    ]
    contacts = [
        {"assigned_to_user_id": user, "date_updated_utc": ago(days=n)}
        for user, n in leads
    ]
    warehouse = make_warehouse(spark, contacts=contacts, users=SAME_NAME_USERS)
    assert collect_tuples(agents.stale_leads_by_agent(warehouse)) == [
        (1, None, 2, 0, 3),
        (2, "Sam", 1, 1, 2),
    ]


def test_tag_performance_and_tag_extremes_use_different_reply_definitions(spark):
    warehouse = make_warehouse(
        spark,
        contacts=make_tagged_contacts(c="a|solo", d="a|b", e="b"),
        conversations=[THREAD],
        messages=[
            message("Inbound", NOW),
            message("inbound", NOW, conversation_id="gone", contact_id="e"),
        ],
    )
    columns = (
        "tag_slug",
        "eng_pct",
        "is_dead",
        "tags_shown",
        "dead_tags",
        "median_eng_pct",
    )
    assert collect_tuples(
        tags.tag_performance(warehouse, min_contacts=2), *columns
    ) == [
        ("a", 50.0, False, 2, 1, 25.0),
        ("b", 0.0, True, 2, 1, 25.0),
    ]
    assert collect_tuples(tags.tag_extremes(warehouse, min_contacts=2, limit=1)) == [
        ("bottom", 1, "a", 2, 0, 0.0),
        ("top", 1, "b", 2, 1, 50.0),
    ]


def test_median_response_time_interpolates_and_ignores_unanswered_conversations(spark):
    inbound = [
        message("inbound", ago(seconds=60), conversation_id=key) for key in "vwx"
    ]
    outbound = [
        message("outbound", ago(seconds=50)),
        message("outbound", ago(seconds=39), conversation_id="w"),
    ]
    conversations = [{"conversation_id": key} for key in "vwx"]
    warehouse = make_warehouse(
        spark, conversations=conversations, messages=inbound + outbound
    )
    assert collect_tuples(responses.median_response_times(warehouse)) == [
        ("agent", "(unknown)", 3, 2, 15.5),
        ("conversation_type", "(unknown)", 3, 2, 15.5),
        ("day_of_week", "4", 3, 2, 15.5),
        ("hour_of_day", "6", 3, 2, 15.5),
    ]


def test_reconciliation_detects_null_close_time_and_uppercase_direction(spark):
    warehouse = make_warehouse(
        spark,
        contacts=[{"contact_id": "c", "date_added_utc": NOW}],
        conversations=[THREAD],
        messages=[message("INBOUND", NOW)],
        opportunities=[{"contact_id": "c", "opp_status": "won", "date_added_utc": NOW}],
    )
    assert collect_tuples(
        funnel.funnel_reconciliation(warehouse), "stage", "view_count", "difference"
    ) == [
        ("booked", 0, 0),
        ("engaged", 1, -1),
        ("opps_created", 1, 0),
        ("opps_won", 0, 1),
        ("showed", 0, 0),
    ]


def test_top_values_label_missing_sources_but_skip_missing_states_and_owners(spark):
    columns = ("lead_source", "state_code", "assigned_to_user_id")
    rows = [("b", "tx", "u2"), ("a", "TX", "u1"), (None, "ca", ""), ("", None, "")]
    warehouse = make_warehouse(
        spark, contacts=[dict(zip(columns, row)) for row in rows]
    )
    top_values_df = profiles.warehouse_top_values(warehouse, contact_values=1)
    assert collect_tuples(
        top_values_df, "dimension", "dimension_value", "row_count", "share_pct"
    ) == [
        ("assigned_to_user_id", "u1", 1, 25.0),
        ("lead_source", "(unknown)", 2, 50.0),
        ("state_code", "TX", 2, 50.0),
    ]


@pytest.mark.parametrize(("newest_first", "order"), [(True, "13402"), (False, "41302")])
def test_message_pagination_has_no_gaps_or_duplicates(spark, newest_first, order):
    messages = [
        message("inbound", timestamp)
        for timestamp in (None, NOW, None, NOW, ago(days=1))
    ]
    warehouse = make_warehouse(
        spark, messages=[*messages, message("inbound", NOW, conversation_id="w")]
    )
    actual_order, cursor, has_more = "", None, True
    while has_more:
        page_df = lookups.search_messages(warehouse, "v", None, 2, newest_first, cursor)
        for _, cursor, has_more in collect_tuples(
            page_df, "row_no", "message_id", "has_more"
        ):
            actual_order += cursor.removeprefix("auto")
    assert actual_order == order


def test_user_pagination_sorts_null_names_last_and_breaks_ties_by_id(spark):
    warehouse = make_warehouse(
        spark, users=[{"user_id": "a"}, *SAME_NAME_USERS, {"full_name": "Zed"}]
    )
    page_df = lookups.search_users(warehouse, descending=True, skip=2, limit=5)
    assert collect_tuples(page_df, "row_no", "user_id") == [(3, "u2"), (4, "a")]


@pytest.fixture(scope="module")
def shop(spark):
    """Return a small warehouse of synthetic data."""
    deal = {"board_id": "b1", "stage_id": "s", "opp_status": "open", "contact_id": "c"}
    return make_warehouse(
        spark,
        contacts=[
            {
                "contact_id": "c",
                "full_name": "Ann \\ Lee",
                "lead_source": "web",
                "date_added_utc": NOW,
            },
            {"full_name": "Bo Lea", "lead_source": "ad", "date_added_utc": ago(days=2)},
            {
                "email": "leo@example.test",
                "lead_source": "ad",
                "date_added_utc": ago(days=2),
            },
        ],
        conversations=[THREAD],
        messages=[
            message("inbound", NOW, message_type="TYPE_SMS"),
            message("inbound", ago(hours=1), message_type="TYPE_EMAIL"),
            message("outbound", ago(hours=2), message_type="TYPE_SMS"),
        ],
        opportunities=[
            deal
            | {"date_last_stage_change_utc": ago(days=31), "assigned_to_user_id": "u1"},
            deal | {"date_last_stage_change_utc": ago(days=32)},
            deal | {"board_id": "b2", "opp_status": "won"},
        ],
        appointments=[{"assigned_to_user_id": "u2", "calendar_id": "k"}],
        users=[{"user_id": "u1"}, {"user_id": "u2"}, {"user_id": "U2"}],
        boards=[
            {"board_id": "b1", "board_name": "Buy"},
            {"board_id": "b2", "board_name": "Sell"},
        ],
        stages=[{"stage_id": "s", "stage_name": "New"}],
    )


def test_avg_days_since_move_is_truncated(shop):
    assert collect_tuples(
        deals.stale_opportunities(shop), "stale_opps", "avg_days_since_move"
    ) == [(2, 31)]


def test_opportunities_by_stage_filters_by_board_or_status(shop):
    assert collect_tuples(
        deals.opportunities_by_stage(shop, board_name="buy"), "opps"
    ) == [(2,)]
    assert collect_tuples(
        deals.opportunities_by_stage(shop, status="WON"), "board_name"
    ) == [("Sell",)]


def test_funnel_filters_by_date_and_source(shop):
    assert collect_tuples(
        funnel.funnel_by_date(shop, last_day="2024-01-29"), "leads_created"
    ) == [(2,)]
    assert collect_tuples(funnel.funnel_by_date(shop, source="web"), "lead_date") == [
        (NOW.date(),)
    ]


def test_funnel_window_includes_only_whole_days(shop):
    leads_df = funnel.funnel_window(shop, days=2).filter(F.col("stage") == "Leads")
    assert collect_tuples(leads_df, "lead_date", "contacts") == [
        (None, 1),
        (NOW.date(), 1),
    ]


def test_rankings_use_selected_metric(shop):
    assert collect_tuples(
        agents.top_agents(shop, "appts_booked", limit=0), "user_id"
    ) == [("u2",)]
    assert collect_tuples(
        funnel.rank_lead_sources(shop, "opps_won", 1), "lead_source"
    ) == [("web",)]
    assert collect_tuples(
        funnel.rank_lead_sources(shop, min_leads=2), "lead_source"
    ) == [("ad",)]


def test_message_reports_apply_filters(shop):
    assert collect_tuples(
        messaging.hourly_message_totals(shop, "inbound", "type_sms")
    ) == [(6, "TYPE_SMS", 1, 1)]
    assert collect_tuples(
        messaging.heatmap_matrix(shop, "inbound"), "day_label", "h04", "h05"
    ) == [("Wed", 0, 1)]
    assert collect_tuples(
        messaging.busiest_message_slots(shop, "outbound"), "hour_of_day"
    ) == [(4,)]
    assert collect_tuples(
        lookups.recent_messages(shop, direction="OUTBOUND"), "message_id"
    ) == [("auto2",)]


@pytest.mark.parametrize(
    ("text", "matches"), [(" LE ", 3), ("le_@", 1), ("b%a", 1), ("\\", 1)]
)
def test_contact_search_supports_like_wildcards(shop, text, matches):
    assert len(collect_rows(lookups.find_contact(shop, text))) == matches


def test_search_matches_ids_exactly_and_text_case_insensitively(shop):
    assert collect_tuples(
        lookups.search(shop, "users", user_id=["u2", "u9"]), "user_id"
    ) == [("u2",)]
    assert (
        lookups.search(
            shop, "messages", conversation_id="v", message_type="type_sms"
        ).count()
        == 2
    )
    assert (
        lookups.search(shop, "appointments", calendar_id="k", contact_id=None).count()
        == 1
    )
    result_df = lookups.search_opportunities(shop, board_id="b2", contact_id="c")
    assert collect_tuples(result_df, "contact_name", "board_name") == [
        ("Ann \\ Lee", "Sell")
    ]


def test_user_and_message_pagination_respects_page_size(spark):
    warehouse = make_warehouse(spark, users=[{}] * 600, messages=[{}] * 1_300)
    pages = [
        collect_tuples(lookups.search_users(warehouse, skip=n, limit=300), "user_id")
        for n in (0, 300)
    ]
    assert len(set(pages[0] + pages[1])) == 600
    result_df = lookups.search_messages(warehouse, page_size=1_200)
    page = collect_tuples(result_df, "row_no", "message_id", "has_more")
    sorted_ids = sorted(f"auto{n}" for n in range(1_300))
    assert page == [
        (row_no, key, True) for row_no, key in enumerate(sorted_ids[:1_200], 1)
    ]


def test_limits_are_clamped(spark):
    warehouse = make_warehouse(
        spark, contacts=[{"full_name": "x"}] * 600, conversations=[{}] * 600
    )
    assert lookups.find_contact(warehouse, "x", 9_999).count() == 100
    assert lookups.recent_conversations(warehouse, -5).count() == 1
    assert lookups.search(warehouse, "contacts", 9_999).count() == 200
    assert (
        adhoc.execute_adhoc_sql(
            warehouse, "SELECT * FROM crm_contacts", max_rows=9_999
        ).count()
        == 500
    )


@pytest.mark.parametrize(
    "request_",
    [
        lambda warehouse: agents.top_agents(warehouse, "user_id; --"),
        lambda warehouse: funnel.rank_lead_sources(warehouse, "opps_created_contacts"),
        lambda warehouse: tags.rank_tags(warehouse, "tag_slug"),
        lambda warehouse: funnel.funnel_by_date(warehouse, "2024-1-5"),
        lambda warehouse: funnel.funnel_by_date(warehouse, last_day="2024-02-30"),
        lambda warehouse: lookups.search(warehouse, "invoices"),
        lambda warehouse: lookups.search_users(warehouse, order_by="shoe_size"),
        lambda warehouse: lookups.search_messages(warehouse, after="no such message"),
        lambda warehouse: lookups.search(warehouse, "users", shoe_size="9"),
    ],
)
def test_unknown_names_and_malformed_dates_are_rejected(shop, request_):
    with pytest.raises(ValueError):
        request_(shop)


@pytest.mark.parametrize(
    ("cap", "expected"), [(1, [("web", True)]), (2, [("web", False), ("ad", False)])]
)
def test_adhoc_sql_preserves_order_and_flags_truncation(shop, cap, expected):
    statement = "SELECT lead_source FROM lead_source_roi WHERE leads_total >= ? ORDER BY 1 DESC;"
    result_df = adhoc.execute_adhoc_sql(shop, statement, [1], cap)
    assert [tuple(row.values()) for row in collect_rows(result_df)] == expected


@pytest.mark.parametrize(
    "statement", ["DROP VIEW crm_users", "SELECT 1; DROP VIEW crm_users"]
)
def test_adhoc_sql_rejects_non_query_statements(shop, statement):
    with pytest.raises(ValueError, match="not a single valid query"):
        adhoc.execute_adhoc_sql(shop, statement)
    assert shop.spark.table("crm_users").count() == 3
