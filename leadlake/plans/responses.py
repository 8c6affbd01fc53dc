"""Reports on lead response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm, times
from leadlake.functions.crm import RESPONSE_BUCKETS
from leadlake.functions.rates import percent, integer_divide, rounded_percent, total
from leadlake.operators import quantiles
from leadlake.operators.joins import join_skewed, look_up
from leadlake.operators.ranking import top_k
from leadlake.operators.replies import (
    is_waiting,
    last_message_time_aggs,
    get_message_events,
    compute_reply_times,
)
from leadlake.params import REPORT_TIME
from leadlake.plans import facts, views
from leadlake.session import stage
from leadlake.warehouse import Warehouse

PERCENTILES = (50, 90, 99)


def response_sla(warehouse: Warehouse, places: int = 2) -> DataFrame:
    """Compute the share of conversations and the mean, min and max response time per bucket."""
    bucket_stats = (
        views.response_times(warehouse)
        .groupBy("response_bucket")
        .agg(
            F.count("*").alias("convs"),
            integer_divide(
                F.sum("response_seconds"), F.count("response_seconds")
            ).alias("avg_seconds"),
            F.min("response_seconds").alias("min_seconds"),
            F.max("response_seconds").alias("max_seconds"),
        )
        .withColumn("bucket_order", RESPONSE_BUCKETS.order("response_bucket"))
    )
    # An unpartitioned window is safe here because there are at most six rows.
    total_conversations = F.sum("convs").over(Window.partitionBy())
    return bucket_stats.select(
        "response_bucket",
        "bucket_order",
        "convs",
        rounded_percent("convs", total_conversations, places).alias("pct"),
        "avg_seconds",
        "min_seconds",
        "max_seconds",
    ).orderBy("bucket_order")


def response_distribution(warehouse: Warehouse, days: int = 30) -> DataFrame:
    """Compute counts for all response buckets and exact response time percentiles.

    Covers conversations started in the last ``days`` days. Only messages are read, so this can
    run before conversations are loaded. Unlike the ``response_times`` view, it matches direction
    values exactly and measures elapsed time.
    """
    messages = warehouse.messages.filter(F.col("direction").isin("inbound", "outbound"))
    # From the large history before the window, only ids are needed, to exclude older conversations.
    is_recent = warehouse.added_within(days)
    older_conversation_ids = messages.filter(~is_recent & crm.is_inbound()).select(
        "conversation_id"
    )
    response_seconds = times.seconds_elapsed(
        "first_inbound_utc", "first_outbound_after_utc"
    )
    responses = (
        compute_reply_times(get_message_events(messages.filter(is_recent)))
        .join(older_conversation_ids.distinct(), "conversation_id", "left_anti")
        .select(response_seconds.alias("seconds"))
    )
    cumulative_counts = quantiles.compute_cumulative_counts(responses, "seconds")
    bucket_counts = [
        F.struct(
            F.lit(label).alias("response_bucket"),
            total(F.when(F.col("bucket") == label, F.col("copies"))).alias("convs"),
        )
        for label in RESPONSE_BUCKETS.labels
    ]
    percentiles = {
        f"p{p}_seconds": quantiles.percentile("seconds", p) for p in PERCENTILES
    }
    summary = cumulative_counts.withColumn(
        "bucket", RESPONSE_BUCKETS.of(F.col("seconds"))
    ).agg(
        F.array(*bucket_counts).alias("buckets"),
        total("copies").alias("counted"),
        F.zeroifnull(F.max("valued")).alias("replied"),
        *(value.alias(name) for name, value in percentiles.items()),
    )
    return summary.select(F.inline("buckets"), "*").select(
        "response_bucket",
        "convs",
        percent("convs", "counted").alias("pct"),
        "replied",
        *percentiles,
    )


def median_response_times(warehouse: Warehouse) -> DataFrame:
    """Compute exact median first-response times by agent, conversation type, weekday and hour."""
    # Materialize the view because it is expensive and the skew join reads its left side twice.
    unused_columns = ("location_id", "first_outbound_after_utc", "response_bucket")
    responses = stage(views.response_times(warehouse).drop(*unused_columns)).rows
    responses_with_owner = join_skewed(
        responses,
        facts.get_contact_owners(warehouse),
        "contact_id",
        ["conversation_id"],
        "left",
    )
    dimensions = {
        "agent": crm.default_if_empty("assigned_to_user_id"),
        "conversation_type": crm.default_if_empty("conversation_type"),
        "day_of_week": times.utc_weekday("first_inbound_utc").cast("string"),
        "hour_of_day": times.utc_hour("first_inbound_utc").cast("string"),
    }
    group_keys = ["dimension", "dimension_value"]
    dimension_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    unpivoted = responses_with_owner.select(
        F.explode(dimension_map).alias(*group_keys), "response_seconds"
    )
    return (
        quantiles.compute_cumulative_counts(unpivoted, "response_seconds", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("convs"),
            F.max("valued").alias("answered"),
            quantiles.median("response_seconds").alias("median_seconds"),
        )
    )


def approx_response_percentiles(
    warehouse: Warehouse, accuracy: int = 10_000
) -> DataFrame:
    """Estimate response time percentiles per month. The overall row has a null month.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    The sketches are mergeable, so a month of any size is partially aggregated before the shuffle.
    """
    fractions = [p / 100 for p in PERCENTILES]
    month = F.trunc(times.utc_day("first_inbound_utc"), "month")
    monthly_stats = (
        views.response_times(warehouse)
        .filter(F.isnotnull("response_seconds"))
        .withColumn("month_start", month)
        .rollup("month_start")
        .agg(
            F.count("*").alias("answered"),
            F.percentile_approx("response_seconds", fractions, accuracy).alias(
                "delays"
            ),
        )
    )
    estimates = [
        F.get("delays", i).alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)
    ]
    return monthly_stats.select("month_start", "answered", *estimates)


def awaiting_reply(warehouse: Warehouse, hours: int = 24, limit: int = 25) -> DataFrame:
    """Return the latest leads with an unanswered inbound message in the last ``hours`` hours."""
    # Skip older messages: they cannot be the latest inbound message or a reply to it.
    recent_events = get_message_events(warehouse.recent(model.MESSAGES, hours / 24))
    last_message_times = recent_events.groupBy("conversation_id").agg(
        *last_message_time_aggs()
    )
    conversations = warehouse.conversations.select(
        "conversation_id", "contact_id", "contact_name"
    )
    unanswered = last_message_times.filter(
        F.isnotnull("last_inbound_utc") & is_waiting()
    )
    sort_order = [F.desc("last_inbound_utc"), "conversation_id"]
    latest_unanswered = top_k(
        unanswered.join(conversations, "conversation_id"), sort_order, limit, "row_no"
    )
    wait_hours = times.hours_between("last_inbound_utc", F.lit(warehouse.as_of))
    return (
        look_up(
            latest_unanswered, facts.get_contact_owners(warehouse), "contact_id", limit
        )
        .join(facts.get_agent_names(warehouse), "assigned_to_user_id", "left")
        .select(
            "row_no",
            "conversation_id",
            "contact_name",
            "last_inbound_utc",
            wait_hours.alias("hours_since_reply"),
            F.col("agent").alias("assigned_to"),
        )
    )


def run_response_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversations and first-response time statistics per bucket."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return response_sla(warehouse)


def run_response_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response buckets and exact percentiles for the last 30 days using only messages."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return response_distribution(warehouse)


def run_median_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median first-response times by agent, conversation type, weekday and hour."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return median_response_times(warehouse)


def run_approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-response time percentiles per month and overall."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return approx_response_percentiles(warehouse)


def run_awaiting_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest leads with an unanswered inbound message in the last 24 hours."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return awaiting_reply(warehouse)
