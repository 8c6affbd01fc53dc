"""First inbound message and first reply timestamps per conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.crm import is_inbound, is_outbound
from leadlake.operators import joins


def get_message_events(messages_df: DataFrame) -> DataFrame:
    """Return IDs, ``inbound`` and ``sent_utc`` for timestamped inbound and outbound messages."""
    is_valid_event = F.isnotnull("date_added_utc") & (is_inbound() | is_outbound())
    return messages_df.filter(is_valid_event).select(
        "message_id",
        "conversation_id",
        is_inbound().alias("inbound"),
        F.col("date_added_utc").alias("sent_utc"),
    )


def compute_reply_times(
    events_df: DataFrame, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Compute first and last timestamps by direction for each conversation with an inbound event.

    ``first_outbound_after_utc`` is the earliest outbound timestamp strictly after the first inbound
    one. A window partitioned by conversation would send millions of messages from an automated
    sender to one task. Events are instead salted with a full-row hash, so rows should be distinct.

    One scan computes each conversation's ``first_inbound_utc`` and ``messages`` count, unless
    ``conversations_df`` supplies them. A second scan finds the replies.
    """
    events_df = events_df.filter(F.isnotnull("conversation_id"))
    if conversations_df is None:
        conversations_df = events_df.groupBy("conversation_id").agg(
            F.min(F.when(F.col("inbound"), F.col("sent_utc"))).alias(
                "first_inbound_utc"
            ),
            F.count("*").alias("messages"),
        )
    bucket_count = joins.salt_bucket_count(events_df.sparkSession, F.col("messages"))
    first_inbound_df = conversations_df.filter(
        F.isnotnull("first_inbound_utc")
    ).withColumn("slices", bucket_count)
    hot_keys_df = (
        first_inbound_df.filter(F.col("slices") > 1)
        .select("conversation_id", "slices")
        .orderBy(F.desc("slices"), "conversation_id")
        .limit(joins.MOST_HOT_KEYS)
    )
    salt = F.pmod(F.xxhash64(*events_df.columns), F.coalesce("slices", F.lit(1)))
    salted_df = events_df.join(
        F.broadcast(hot_keys_df), "conversation_id", "left"
    ).select(*events_df.columns, salt.alias("_slice"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    replicated_df = first_inbound_df.select(
        "conversation_id", "first_inbound_utc", all_salts.alias("_slice")
    )
    is_reply = ~F.col("inbound") & (F.col("sent_utc") > F.col("first_inbound_utc"))
    first_reply_time = F.min(F.when(is_reply, F.col("sent_utc")))
    return (
        salted_df.join(replicated_df, ["conversation_id", "_slice"])
        .groupBy("conversation_id", "first_inbound_utc")
        .agg(
            first_reply_time.alias("first_outbound_after_utc"),
            *last_message_time_aggs(),
        )
    )


def last_message_time_aggs() -> list[Column]:
    """Return aggregates for the latest inbound and outbound message event timestamps."""
    inbound = F.col("inbound")
    sent_utc = F.col("sent_utc")
    return [
        F.max(F.when(inbound, sent_utc)).alias("last_inbound_utc"),
        F.max(F.when(~inbound, sent_utc)).alias("last_outbound_utc"),
    ]


def is_waiting() -> Column:
    """Check whether the latest inbound message is unanswered.

    An outbound message with the same timestamp counts as a reply.
    """
    return F.isnull("last_outbound_utc") | (
        F.col("last_outbound_utc") < F.col("last_inbound_utc")
    )
