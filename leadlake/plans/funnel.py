"""Reports on lead acquisition and conversion."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm, times
from leadlake.functions.rates import percent
from leadlake.operators.ranking import top_k
from leadlake.operators.selection import matching
from leadlake.params import REPORT_TIME, parse_date, clamp, validate_choice
from leadlake.plans import facts, views
from leadlake.session import StagedDataset
from leadlake.warehouse import Warehouse

SOURCE_MEASURES = (
    "leads_total",
    "leads_last30",
    "engaged_contacts",
    "opps_won",
    "value_won",
    "avg_value_per_lead",
    "win_rate_pct",
    "engaged_pct",
)

# Maps each stage on the funnel dashboard to its column in the funnel view.
DASHBOARD_STAGES = {
    "Leads": "leads_created",
    "Engaged": "engaged_contacts",
    "Opps": "opps_created",
    "Won": "opps_won",
}


def daily_lead_trend(
    warehouse: Warehouse, windows: tuple[int, ...] = (60, 30)
) -> DataFrame:
    """Count new leads per day, with one column per window. Each window's oldest day is partial."""
    counts = [
        F.count_if(warehouse.added_within(n)).alias(f"new_leads_{n}d") for n in windows
    ]
    return (
        warehouse.recent(model.CONTACTS, max(windows))
        .groupBy(times.utc_day("date_added_utc").alias("lead_date"))
        .agg(*counts)
    )


def funnel_by_date(
    warehouse: Warehouse,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    source: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the daily funnel of leads created from ``first_day`` to ``last_day``, newest first."""
    filtered = _filter_by_created_date(
        warehouse,
        None if first_day is None else parse_date(first_day),
        None if last_day is None else parse_date(last_day),
    )
    funnel = matching(views.daily_lead_funnel(filtered), lead_source=source).drop(
        "appts_showed"
    )
    order = [F.desc("lead_date"), F.desc("leads_created"), "lead_source"]
    return top_k(funnel, order, clamp(limit, 500), "row_no")


def funnel_window(
    warehouse: Warehouse, days: int = 30, by_source: bool = False
) -> DataFrame:
    """Return the four funnel stage counts for each full day of the window, in long format.

    Rows with a null ``lead_date`` hold the window's totals.
    """
    cutoff = warehouse.days_ago(days)
    first_day = cutoff.date() + timedelta(days=cutoff.time() != time.min)
    keys = ["lead_date", "lead_source"] if by_source else ["lead_date"]
    stage_aggs = [
        F.sum(column).alias(stage) for stage, column in DASHBOARD_STAGES.items()
    ]
    return (
        views.daily_lead_funnel(_filter_by_created_date(warehouse, first_day, None))
        .groupingSets([keys, []], *keys)
        .agg(*stage_aggs, F.count_distinct("lead_date").alias("day_count"))
        .withColumn("all_leads", F.col("Leads"))
        .unpivot(
            [*keys, "day_count", "all_leads"],
            list(DASHBOARD_STAGES),
            "stage",
            "contacts",
        )
        .withColumn("pct_of_leads", percent("contacts", "all_leads"))
        .select(*keys, "stage", "contacts", "pct_of_leads", "day_count")
    )


def recent_cohorts(warehouse: Warehouse, weeks: int = 12) -> DataFrame:
    """Report conversion for the latest weekly cohorts. Newer ones have had less time to convert."""
    weeks = clamp(weeks, 104)
    cohort_starts = (
        warehouse.contacts.filter(F.isnotnull("date_added_utc"))
        .groupBy(times.week_start(times.utc_day("date_added_utc")))
        .agg(F.unix_micros(F.min("date_added_utc")).alias("micros"))
        .orderBy(F.desc("micros"))
        .take(weeks)
    )
    cutoff = F.timestamp_micros(F.lit(cohort_starts[-1].micros if cohort_starts else 0))
    filtered = _filter_to_contacts(warehouse, F.col("date_added_utc") >= cutoff)
    cohorts = views.funnel_cohorts(filtered).drop(
        "engaged_90d", "booked_14d", "booked_90d"
    )
    latest_cohorts = top_k(cohorts, [F.desc("lead_week")], weeks, "week_rank")
    return latest_cohorts.select("lead_week", "week_rank", *cohorts.columns[1:])


def rank_lead_sources(
    warehouse: Warehouse,
    order_by: str = "leads_total",
    limit: int = 25,
    min_leads: int = 0,
) -> DataFrame:
    """Rank lead sources with at least ``min_leads`` leads by ``order_by``, descending."""
    order = [
        F.desc(validate_choice(order_by, SOURCE_MEASURES, "order_by")),
        "lead_source",
    ]
    sources = views.lead_source_roi(warehouse).filter(F.col("leads_total") >= min_leads)
    return top_k(
        sources.drop("appts_booked_contacts"), order, clamp(limit, 200), "source_rank"
    )


def activity_decay_summary(warehouse: Warehouse) -> DataFrame:
    """Return the contact count and the range of days since last activity per decay bucket."""
    return (
        views.activity_decay(warehouse)
        .groupBy("decay_bucket")
        .agg(
            crm.DECAY_BUCKETS.order("decay_bucket").alias("bucket_order"),
            F.count("*").alias("contacts"),
            F.min("days_since_activity").alias("min_days"),
            F.max("days_since_activity").alias("max_days"),
        )
    )


def lenient_stage_count_aggs() -> dict[str, Column]:
    """Return aggregates that count contacts per stage by existence and status, not timestamps."""
    return {
        "engaged": F.count("replied"),
        "booked": F.count("booked"),
        "showed": F.count_if("showed"),
        "opps_created": F.count("has_deal"),
        "opps_won": F.count_if(F.col("wins") > 0),
    }


def funnel_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Reconcile the funnel view's counts with the lenient pre-load counts, per day and stage.

    Differences indicate missing timestamps, orphaned messages or inconsistent direction casing.
    """
    view_cols = {
        "engaged": "engaged",
        "booked": "first_booked_utc",
        "showed": "first_showed_utc",
        "opps_created": "first_opp_utc",
        "opps_won": "first_won_utc",
    }
    count_pairs = [
        F.struct(
            F.count(view_cols[stage]).alias("view_count"),
            lenient_agg.alias("check_count"),
        ).alias(stage)
        for stage, lenient_agg in lenient_stage_count_aggs().items()
    ]
    replies = facts.get_lenient_replies(warehouse.conversations, warehouse.messages)
    return (
        views.lead_journeys(warehouse)
        .join(replies, "contact_id", "left")
        .groupBy("lead_date")
        .agg(*count_pairs)
        .unpivot("lead_date", list(view_cols), "stage", "counts")
        .select("lead_date", "stage", "counts.*")
        .withColumn("difference", F.col("check_count") - F.col("view_count"))
    )


def _filter_by_created_date(
    warehouse: Warehouse, first_day: date | None, last_day: date | None
) -> Warehouse:
    """Filter contacts on the stored timestamp, not a derived day, to allow Parquet pushdown."""
    added_at = F.col("date_added_utc")
    predicate = F.lit(True)
    if first_day:
        predicate &= added_at >= datetime.combine(first_day, time.min, UTC)
    if last_day:
        predicate &= added_at <= datetime.combine(last_day, time.max, UTC)
    return (
        _filter_to_contacts(warehouse, predicate)
        if first_day or last_day
        else warehouse
    )


def _filter_to_contacts(warehouse: Warehouse, predicate: Column) -> Warehouse:
    """Filter the warehouse to contacts matching ``predicate``, and prune their child tables.

    If the parent keys are small enough to broadcast, a semi join drops unrelated rows on read.
    Otherwise it is cheaper to aggregate the child tables first, as the views do, than to join them.
    If the whole contacts table is that small, pruning is not worth the cost of counting the keys.
    """
    is_small_table = StagedDataset(warehouse.contacts).is_small
    warehouse = warehouse.narrowed(model.CONTACTS, warehouse.contacts.filter(predicate))
    if is_small_table:
        return warehouse
    child_tables = {
        model.CONTACTS: [model.CONVERSATIONS, model.OPPORTUNITIES, model.APPOINTMENTS]
    }
    if warehouse.threads is None:
        child_tables[model.CONVERSATIONS] = [model.MESSAGES]
    for parent, tables in child_tables.items():
        keys = StagedDataset(warehouse.rows(parent).select(parent.key))
        if not keys.is_small:
            break
        for table in tables:
            matched = warehouse.rows(table).join(
                F.broadcast(keys.rows), parent.key, "left_semi"
            )
            warehouse = warehouse.narrowed(table, matched)
    return warehouse


def run_daily_lead_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new leads per day over the last 60 and the last 30 days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return daily_lead_trend(warehouse)


def run_funnel_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest 100 rows of the daily funnel for the first four weeks of 2024."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return funnel_by_date(warehouse, "2024-01-01", "2024-01-28")


def run_funnel_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four funnel stage counts for each of the last 30 days, with totals."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return funnel_window(warehouse)


def run_funnel_window_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel stage counts per day and lead source over the last 30 days, with totals."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return funnel_window(warehouse, by_source=True)


def run_funnel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the funnel view with the lenient pre-load rules for each day."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return funnel_reconciliation(warehouse)


def run_recent_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion for the 12 latest weekly cohorts."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return recent_cohorts(warehouse)


def run_rank_lead_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 sources by lead count."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return rank_lead_sources(warehouse)


def run_activity_decay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by time since their last activity."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return activity_decay_summary(warehouse)
