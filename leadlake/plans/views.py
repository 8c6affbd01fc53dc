"""The eight analytic views used by reports and ad hoc SQL, and the contact-tag bridge table."""

from __future__ import annotations

import copy
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model, session
from leadlake.functions import crm, times
from leadlake.functions.rates import sum_money, percent, total
from leadlake.operators.replies import get_message_events, compute_reply_times
from leadlake.params import REPORT_TIME
from leadlake.plans import facts
from leadlake.warehouse import Warehouse

# Cohort conversion windows, in days, for each funnel stage.
COHORT_WINDOWS = {
    "engaged": (7, 30, 90),
    "booked": (14, 30, 90),
    "opp": (30, 90),
    "won": (30, 90),
}
# Contact columns required by the views built on lead journeys.
JOURNEY_COLUMNS = ("date_added_utc", "lead_source", "tag_list")


def daily_lead_funnel(warehouse: Warehouse) -> DataFrame:
    """Count the leads that ever reached each funnel stage, by creation date and source.

    All counts are of contacts. Every stage except engagement requires a timestamp.
    Stages are counted independently, so a later stage's count can exceed an earlier one's.
    """
    funnel = (
        lead_journeys(warehouse)
        .groupBy("lead_date", crm.default_if_empty("lead_source").alias("lead_source"))
        .agg(
            F.count("*").alias("leads_created"),
            F.count("engaged").alias("engaged_contacts"),
            F.count("first_booked_utc").alias("appts_booked"),
            F.count("first_showed_utc").alias("appts_showed"),
            F.count("first_opp_utc").alias("opps_created"),
            F.count("first_won_utc").alias("opps_won"),
        )
    )
    return funnel.withColumns(
        {
            "engaged_pct": percent("engaged_contacts", "leads_created"),
            "booked_pct": percent("appts_booked", "leads_created"),
            "won_pct": percent("opps_won", "leads_created"),
        }
    )


def funnel_cohorts(warehouse: Warehouse) -> DataFrame:
    """Count the leads per weekly cohort that reached each stage within each conversion window.

    Windows are measured in calendar days, and weeks start on Sunday. A stage reached before the
    lead was created counts as within the window.
    """
    stage_aggs = []
    for stage, windows in COHORT_WINDOWS.items():
        days_to_stage = F.datediff(times.utc_day(f"first_{stage}_utc"), "lead_date")
        stage_aggs += [
            F.count_if(days_to_stage <= days).alias(f"{stage}_{days}d")
            for days in windows
        ]
    cohorts = (
        lead_journeys(warehouse)
        .groupBy(times.week_start(F.col("lead_date")).alias("lead_week"))
        .agg(F.count("*").alias("leads_in_cohort"), *stage_aggs)
    )
    return cohorts.withColumns(
        {
            "engaged_7d_pct": percent("engaged_7d", "leads_in_cohort"),
            "won_90d_pct": percent("won_90d", "leads_in_cohort"),
        }
    )


def agent_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Aggregate leads, messages, appointments and deals per owner, including unknown user ids.

    Messages are attributed to the owner of their conversation's contact. Metrics from each table
    are unioned and aggregated once, which avoids outer joins between per-table aggregates.
    """
    owner = F.col("assigned_to_user_id").alias("user_id")
    true_lit = F.lit(True)
    is_won = crm.is_won()
    in_last_7_days = warehouse.added_within(7)
    is_closed = F.coalesce(
        crm.is_any_of("opp_status", *crm.CLOSED_STATUSES), F.lit(False)
    )
    conversation_activity = facts.get_conversation_activity(warehouse)
    message_counts = facts.count_messages_per_contact(
        warehouse, conversation_activity, "outbound", "inbound", "outbound_last7"
    )
    leads = warehouse.contacts.join(message_counts, "contact_id", "left").select(
        owner,
        true_lit.alias("lead"),
        in_last_7_days.alias("lead_last7"),
        warehouse.added_within(30).alias("lead_last30"),
        "outbound",
        "inbound",
        "outbound_last7",
    )
    bookings = warehouse.appointments.select(
        owner, true_lit.alias("booking"), crm.has_showed().alias("showed")
    )
    deals = warehouse.opportunities.select(
        owner,
        true_lit.alias("deal"),
        is_won.alias("won"),
        crm.is_any_of("opp_status", "lost").alias("lost"),
        F.when(~is_closed, F.col("monetary_value")).alias("open_value"),
        F.when(is_won, F.col("monetary_value")).alias("won_value"),
    )
    return (
        leads.unionByName(bookings, allowMissingColumns=True)
        .unionByName(deals, allowMissingColumns=True)
        .filter(F.col("user_id") != "")
        .groupBy("user_id")
        .agg(
            F.count_if("lead").alias("leads_assigned"),
            F.count_if("lead_last7").alias("leads_last7"),
            F.count_if("lead_last30").alias("leads_last30"),
            total("outbound").alias("msgs_outbound"),
            total("inbound").alias("msgs_inbound"),
            total("outbound_last7").alias("msgs_out_last7"),
            percent(total("inbound"), total("outbound")).alias("reply_rate_pct"),
            F.count_if("booking").alias("appts_booked"),
            F.count_if("showed").alias("appts_showed"),
            F.count_if("deal").alias("opps_total"),
            F.count_if("won").alias("opps_won"),
            F.count_if("lost").alias("opps_lost"),
            sum_money("open_value").alias("value_open"),
            sum_money("won_value").alias("value_won"),
        )
    )


def lead_source_roi(warehouse: Warehouse) -> DataFrame:
    """Aggregate volume, engagement, wins and won value per lead source, including undated leads.

    Wins count deals rather than contacts, so the win rate can exceed 100%.
    """
    source_stats = (
        _build_journeys(warehouse)
        .groupBy(crm.default_if_empty("lead_source").alias("lead_source"))
        .agg(
            F.count("*").alias("leads_total"),
            F.count_if(warehouse.added_within(30)).alias("leads_last30"),
            F.count("engaged").alias("engaged_contacts"),
            F.count("booked").alias("appts_booked_contacts"),
            F.count("has_deal").alias("opps_created_contacts"),
            total("wins").alias("opps_won"),
            sum_money("won_value").alias("value_won"),
        )
    )
    return source_stats.withColumns(
        {
            "avg_value_per_lead": F.col("value_won").cast("double")
            / F.col("leads_total"),
            "win_rate_pct": percent("opps_won", "leads_total"),
            "engaged_pct": percent("engaged_contacts", "leads_total"),
        }
    )


def response_times(warehouse: Warehouse) -> DataFrame:
    """Compute the time from first inbound message to first reply for each known conversation."""
    response_seconds = times.seconds_between(
        "first_inbound_utc", "first_outbound_after_utc"
    )
    threads = warehouse.threads
    if threads is not None and "first_outbound_after_utc" in threads.columns:
        reply_times = threads.filter(F.isnotnull("first_inbound_utc"))
    else:
        reply_times = compute_reply_times(
            get_message_events(warehouse.messages), threads
        )
    return (
        reply_times.join(warehouse.conversations, "conversation_id")
        .select(
            "conversation_id",
            "location_id",
            "contact_id",
            "conversation_type",
            "first_inbound_utc",
            "first_outbound_after_utc",
            response_seconds.alias("response_seconds"),
        )
        .withColumn(
            "response_bucket", crm.RESPONSE_BUCKETS.of(F.col("response_seconds"))
        )
    )


def message_heatmap(warehouse: Warehouse) -> DataFrame:
    """Count messages and distinct conversations and contacts by direction, weekday, hour and type.

    Distinct counts are exact, and values are grouped as stored. Stored bitmaps are used when
    available to avoid scanning messages. Otherwise messages are pre-aggregated by heatmap cell,
    conversation and contact, because two distinct counts would expand each message into three rows.
    """
    if warehouse.heatmap is not None:
        return warehouse.heatmap
    group_keys = ["direction", "day_of_week", "hour_of_day", "message_type"]
    id_columns = ["conversation_id", "contact_id"]
    is_contact = F.col("kind") == 1
    return (
        timed_messages(warehouse)
        .groupBy(*group_keys, *id_columns)
        .agg(F.count("*").alias("messages"))
        .select(
            *group_keys,
            "messages",
            F.posexplode(F.array(*id_columns)).alias("kind", "id"),
        )
        .groupBy(*group_keys, "kind", "id")
        .agg(F.sum("messages").alias("messages"))
        .groupBy(*group_keys)
        .agg(
            total(F.when(~is_contact, F.col("messages"))).alias("msg_count"),
            F.count_if(~is_contact & F.isnotnull("id")).alias("distinct_convs"),
            F.count_if(is_contact & F.isnotnull("id")).alias("distinct_contacts"),
        )
    )


def tag_engagement(warehouse: Warehouse) -> DataFrame:
    """Aggregate replies, deals and wins per tag, attributing a contact's full value to each tag."""
    contacts = warehouse.journeys
    if contacts is None:
        contacts = warehouse.contacts.join(
            facts.replies(warehouse), "contact_id", "left"
        ).join(facts.deals(warehouse.opportunities), "contact_id", "left")
    tag_stats = (
        facts.explode_tags(contacts)
        .groupBy("tag_slug")
        .agg(
            F.count("*").alias("contacts"),
            F.count("engaged").alias("engaged_contacts"),
            F.count("has_deal").alias("opps_contacts"),
            total("wins").alias("won_opps"),
            sum_money("won_value").alias("won_value"),
        )
    )
    return tag_stats.withColumns(
        {
            "engaged_pct": percent("engaged_contacts", "contacts"),
            "win_pct": percent("won_opps", "contacts"),
        }
    )


def activity_decay(warehouse: Warehouse) -> DataFrame:
    """Compute each contact's last activity time and recency. Contact creation is not activity."""
    deal_last_modified = F.coalesce("date_updated_utc", "date_added_utc")
    latest_events = (
        warehouse.conversations.select("contact_id", "last_message_date_utc")
        .union(warehouse.opportunities.select("contact_id", deal_last_modified))
        .union(warehouse.appointments.select("contact_id", "start_time_utc"))
        .toDF("contact_id", "signal_utc")
        .groupBy("contact_id")
        .agg(F.max("signal_utc").alias("signal_utc"))
    )
    last_activity = F.greatest("date_updated_utc", "signal_utc")
    return (
        warehouse.contacts.join(latest_events, "contact_id", "left")
        .select(
            "contact_id",
            "assigned_to_user_id",
            "lead_source",
            last_activity.alias("last_activity_utc"),
            times.days_between(last_activity, F.lit(warehouse.as_of)).alias(
                "days_since_activity"
            ),
        )
        .withColumn("decay_bucket", crm.DECAY_BUCKETS.of(F.col("days_since_activity")))
    )


def contact_tags(warehouse: Warehouse) -> DataFrame:
    """Return one row per contact and tag, deduplicating tags within each row to avoid a shuffle."""
    return facts.explode_tags(warehouse.contacts).select("contact_id", "tag_slug")


def stored_contact_tags(warehouse: Warehouse) -> DataFrame:
    """Read the contact-tag bridge table from the last rebuild, or compute it if none exists."""
    try:
        return warehouse.rows(model.CONTACT_TAGS)
    except FileNotFoundError:
        return contact_tags(warehouse)


def lead_journeys(warehouse: Warehouse) -> DataFrame:
    """Return contacts that have a creation date, with ``lead_date`` and all per-contact facts."""
    dated_journeys = _build_journeys(warehouse).filter(F.isnotnull("date_added_utc"))
    return dated_journeys.withColumn("lead_date", times.utc_day("date_added_utc"))


def timed_messages(warehouse: Warehouse) -> DataFrame:
    """Return messages with a non-null timestamp and direction, adding UTC weekday and hour."""
    valid_messages = warehouse.messages.filter(
        F.isnotnull("date_added_utc") & F.isnotnull("direction")
    )
    return valid_messages.withColumns(
        {
            "day_of_week": times.utc_weekday("date_added_utc"),
            "hour_of_day": times.utc_hour("date_added_utc"),
        }
    )


def with_lead_journeys(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse with lead journeys materialized for reuse across views."""
    warehouse_copy = copy.copy(warehouse)
    unused_columns = (
        name for name in model.CONTACTS.columns if name not in JOURNEY_COLUMNS
    )
    warehouse_copy.journeys = session.stage(
        _build_journeys(warehouse).drop(*unused_columns)
    ).rows
    return warehouse_copy


def _build_journeys(warehouse: Warehouse) -> DataFrame:
    if warehouse.journeys is not None:
        return warehouse.journeys
    return (
        warehouse.contacts.join(facts.replies(warehouse), "contact_id", "left")
        .join(facts.aggregate_bookings(warehouse.appointments), "contact_id", "left")
        .join(facts.deals(warehouse.opportunities), "contact_id", "left")
    )


VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "daily_lead_funnel": daily_lead_funnel,
    "funnel_cohorts": funnel_cohorts,
    "agent_leaderboard": agent_leaderboard,
    "lead_source_roi": lead_source_roi,
    "response_times": response_times,
    "message_heatmap": message_heatmap,
    "tag_engagement": tag_engagement,
    "activity_decay": activity_decay,
}


def run_daily_lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by day and source, and how many replied, booked, showed and were won."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return daily_lead_funnel(warehouse)


def run_funnel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads per weekly cohort that reached each stage within each conversion window."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return funnel_cohorts(warehouse)


def run_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads, messages, appointments and deals per agent."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return agent_leaderboard(warehouse)


def run_lead_source_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, engagement, wins and won value per lead source."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return lead_source_roi(warehouse)


def run_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first inbound message to first reply for each conversation."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return response_times(warehouse)


def run_message_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume and reach by direction, weekday, hour and type."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return message_heatmap(warehouse)


def run_tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate replies, deals and wins per contact tag."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return tag_engagement(warehouse)


def run_activity_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact's last activity time and recency."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return activity_decay(warehouse)
