"""Reports on the volume and timing of inbound and outbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions import crm, times
from leadlake.operators.ranking import top_k
from leadlake.operators.selection import matching
from leadlake.params import REPORT_TIME, clamp
from leadlake.plans import facts, views
from leadlake.session import create_local_df
from leadlake.warehouse import Warehouse

DAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

_SLOT_COLUMNS = ["direction", "day_of_week", "hour_of_day"]


def hourly_message_totals(
    warehouse: Warehouse, direction: str = "outbound", message_type: str | None = None
) -> DataFrame:
    """Count messages per UTC hour and upper-cased type, with each hour's total across all types."""
    counts = (
        _filter_messages(warehouse, direction)
        .groupBy("hour_of_day", F.upper("message_type").alias("message_type"))
        .agg(F.count("*").alias("msgs"))
        .withColumn("hour_msgs", F.sum("msgs").over(Window.partitionBy("hour_of_day")))
    )
    return matching(counts, message_type=message_type)


def message_types(warehouse: Warehouse, direction: str = "outbound") -> DataFrame:
    """Count messages per type for one direction, to populate a dashboard filter."""
    return (
        _filter_messages(warehouse, direction)
        .groupBy(F.upper("message_type").alias("message_type"))
        .agg(F.count("*").alias("msgs"))
    )


def heatmap_matrix(
    warehouse: Warehouse, direction: str = "outbound", message_type: str | None = None
) -> DataFrame:
    """Pivot message counts to one row per weekday and one column per hour, filling nulls with 0."""
    matrix = (
        _filter_messages(warehouse, direction, message_type)
        .groupBy("day_of_week")
        .pivot("hour_of_day", list(range(24)))
        .count()
        .fillna(0)
        .toDF("day_of_week", *(f"h{hour:02d}" for hour in range(24)))
    )
    label = F.element_at(F.lit(DAY_LABELS), F.col("day_of_week"))
    return matrix.select("day_of_week", label.alias("day_label"), *matrix.columns[1:])


def busiest_message_slots(
    warehouse: Warehouse, direction: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the top (direction, weekday, hour) slots by message count."""
    slots = (
        _filter_messages(warehouse, direction)
        .groupBy(*_SLOT_COLUMNS)
        .agg(F.count("*").alias("msg_count"))
    )
    return top_k(
        slots, [F.desc("msg_count"), *_SLOT_COLUMNS], clamp(limit, 500), "slot_rank"
    )


def message_time_histograms(warehouse: Warehouse) -> DataFrame:
    """Count timestamped messages for all 24 hours and all 7 weekdays. Here Monday is weekday 0."""
    hour = times.utc_hour("date_added_utc").alias("hour")
    weekday = F.weekday(times.utc_day("date_added_utc")).alias("weekday")
    counts = (
        warehouse.messages.filter(F.isnotnull("date_added_utc"))
        .groupBy(hour, weekday)
        .agg(F.count("*").alias("msgs"))
        .unpivot("msgs", ["hour", "weekday"], "axis", "slot")
    )
    slots = [("hour", n, 0) for n in range(24)] + [("weekday", n, 0) for n in range(7)]
    zero_counts = create_local_df(
        warehouse.spark, slots, "axis string, slot int, msgs bigint"
    )
    return (
        zero_counts.unionByName(counts)
        .groupBy("axis", "slot")
        .agg(F.sum("msgs").alias("msgs"))
    )


def sms_touch_histogram(warehouse: Warehouse) -> DataFrame:
    """Bucket contacts by outbound SMS count, including contacts with none."""
    activity = facts.get_conversation_activity(warehouse, crm.is_outbound_sms())
    sms_counts = facts.count_messages_per_contact(warehouse, activity, "texts")
    return (
        warehouse.contacts.join(sms_counts, "contact_id", "left")
        .select(crm.TOUCH_BUCKETS.of(F.zeroifnull("texts")).alias("bucket"))
        .groupBy("bucket")
        .agg(
            crm.TOUCH_BUCKETS.order("bucket").alias("bucket_order"),
            F.count("*").alias("contacts"),
        )
    )


def approx_heatmap_reach(warehouse: Warehouse, precision: int = 14) -> DataFrame:
    """Estimate distinct conversations and contacts per slot, with weekday and direction subtotals.

    Only one HyperLogLog sketch per task and slot is shuffled, whereas exact counts would shuffle
    every id. Subtotals merge the slots' sketches. The default precision gives about 0.8% error.
    """
    sketches = (
        views.timed_messages(warehouse)
        .groupBy(*_SLOT_COLUMNS)
        .agg(
            F.count("*").alias("msgs"),
            F.hll_sketch_agg("conversation_id", precision).alias("convs"),
            F.hll_sketch_agg("contact_id", precision).alias("contacts"),
        )
    )
    return sketches.groupingSets(
        [_SLOT_COLUMNS, _SLOT_COLUMNS[:2], _SLOT_COLUMNS[:1]], *_SLOT_COLUMNS
    ).agg(
        F.sum("msgs").alias("msg_count"),
        F.hll_sketch_estimate(F.hll_union_agg("convs")).alias("approx_convs"),
        F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("approx_contacts"),
    )


def _filter_messages(
    warehouse: Warehouse, direction: str | None, message_type: str | None = None
) -> DataFrame:
    return matching(
        views.timed_messages(warehouse), direction=direction, message_type=message_type
    )


def run_sms_touch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket contacts by outbound SMS count."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return sms_touch_histogram(warehouse)


def run_hourly_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound messages per hour, by type and overall."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return hourly_message_totals(warehouse)


def run_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound messages per type."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return message_types(warehouse)


def run_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-by-hour matrix of outbound message counts."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return heatmap_matrix(warehouse)


def run_busiest_message_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (direction, weekday, hour) slots by message count."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return busiest_message_slots(warehouse)


def run_message_time_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages for every hour of the day and every weekday."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return message_time_histograms(warehouse)


def run_approx_heatmap_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct conversations and contacts per weekday and hour, with subtotals."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return approx_heatmap_reach(warehouse)
