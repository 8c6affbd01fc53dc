"""Preliminary lead funnel computed directly from the CSV shards, before the warehouse load."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm, times
from leadlake.functions.rates import percent
from leadlake.operators.merge import last_per_key
from leadlake.operators.selection import changed_since
from leadlake.params import REPORT_TIME, as_utc
from leadlake.plans import facts
from leadlake.plans.funnel import lenient_stage_count_aggs
from leadlake.sources import shards
from leadlake.sources.shards import FILE_ORDER

log = logging.getLogger(__name__)

# The funnel's input tables and the columns required from each.
_REQUIRED_COLUMNS = {
    model.CONTACTS: ("contact_id", "lead_source", "date_added_utc"),
    model.CONVERSATIONS: ("conversation_id", "contact_id"),
    model.MESSAGES: ("conversation_id", "contact_id", "direction"),
    model.APPOINTMENTS: (
        "contact_id",
        "appointment_status",
        "start_time_utc",
        "date_added_utc",
    ),
    model.OPPORTUNITIES: (
        "contact_id",
        "opp_status",
        "monetary_value",
        "date_added_utc",
        "date_closed_utc",
    ),
}


def check_extracts_exist(files: DataFrame) -> dict[str, bool]:
    """Return whether each entity required by the funnel has any full extract files."""
    required_entities = [table.entity for table in _REQUIRED_COLUMNS]
    extract_names = files.select(shards.extract_name()).filter(
        F.col("extract_name").isin(required_entities)
    )
    found_entities = {
        row.extract_name
        for row in extract_names.distinct().take(len(required_entities))
    }
    return {entity: entity in found_entities for entity in required_entities}


def preload_funnel(
    files: DataFrame,
    as_of: datetime | str | None = None,
    days: int = 90,
    by_source: bool = False,
) -> DataFrame:
    """Compute the daily funnel for leads created in the last ``days`` days.

    The grand total row has a null ``lead_date``. The input has not been validated or deduplicated,
    so the rules are lenient: any version of a row counts, stages do not require timestamps, and
    an entity with no files is treated as empty.
    """
    log.info("extracts present: %s", check_extracts_exist(files))
    contacts, conversations, messages, appointments, opportunities = (
        shards.parse_typed_rows(
            shards.filter_by_extract(files, table.entity), table.only(*columns)
        ).select(*columns, *FILE_ORDER)
        for table, columns in _REQUIRED_COLUMNS.items()
    )
    recent_contacts = changed_since(
        contacts, "date_added_utc", as_utc(as_of) - timedelta(days=days)
    )
    leads = last_per_key(
        recent_contacts.dropna(subset="contact_id"), "contact_id", FILE_ORDER
    ).select(
        "contact_id",
        times.utc_day("date_added_utc").alias("lead_date"),
        crm.default_if_empty("lead_source").alias("lead_source"),
    )
    deduped_conversations = last_per_key(
        conversations.dropna(), "conversation_id", FILE_ORDER
    )
    journeys = (
        leads.join(
            facts.get_lenient_replies(deduped_conversations, messages),
            "contact_id",
            "left",
        )
        .join(facts.aggregate_bookings(appointments), "contact_id", "left")
        .join(facts.deals(opportunities), "contact_id", "left")
    )
    group_keys = ["lead_date", "lead_source"] if by_source else ["lead_date"]
    stage_aggs = [
        count.alias(stage) for stage, count in lenient_stage_count_aggs().items()
    ]
    funnel = (
        journeys.groupingSets([group_keys, []], *group_keys)
        .agg(F.count("*").alias("leads_created"), *stage_aggs)
        .withColumn("engaged_pct", percent("engaged", "leads_created"))
    )
    return funnel.fillna({"lead_source": "(all sources)"}) if by_source else funnel


def run_preload_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day lead funnel directly from the shards, before the warehouse load."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return preload_funnel(files, REPORT_TIME)


def run_preload_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day lead funnel by day and lead source directly from the shards."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    return preload_funnel(files, REPORT_TIME, by_source=True)
