"""Contact activity facts, aggregated to one row per contact.

Messages, bookings and deals are always pre-aggregated to one row per join key. That prevents
join fan-out, and the map-side aggregate removes the skew from hot keys, such as an automated line
that accounts for a third of all messages. A report computes only the measures that it uses,
since Spark prunes the others.
"""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.crm import (
    has_showed,
    is_inbound,
    is_outbound,
    is_outbound_sms,
    is_won,
    tag_slugs,
)
from leadlake.operators.joins import join_skewed
from leadlake.session import stage
from leadlake.warehouse import Warehouse


def explode_tags(contacts: DataFrame) -> DataFrame:
    """Explode contacts to one row per ``tag_slug``. Join facts first, to join fewer rows."""
    return contacts.withColumn("tag_slug", F.explode(tag_slugs()))


def get_conversation_activity(
    warehouse: Warehouse, predicate: Column | None = None
) -> DataFrame:
    """Aggregate messages per conversation, or reuse the warehouse's precomputed aggregates.

    Callers whose measures count only some messages can pass ``predicate`` to shuffle less data.
    """
    if warehouse.threads is not None:
        return warehouse.threads
    messages = (
        warehouse.messages
        if predicate is None
        else warehouse.messages.filter(predicate)
    )
    return messages.groupBy("conversation_id").agg(
        F.count("*").alias("messages"),
        F.count_if(is_inbound()).alias("inbound"),
        F.count_if(is_outbound()).alias("outbound"),
        F.count_if(is_outbound() & warehouse.added_within(7)).alias("outbound_last7"),
        F.count_if(is_outbound_sms()).alias("texts"),
        F.min(F.when(is_inbound(), F.col("date_added_utc"))).alias("first_inbound_utc"),
    )


def with_conversation_activity(warehouse: Warehouse) -> Warehouse:
    """Copy the warehouse with conversation activity staged, for reuse across views and reports."""
    warehouse_copy = copy.copy(warehouse)
    if warehouse_copy.threads is None:
        warehouse_copy.threads = stage(get_conversation_activity(warehouse_copy)).rows
    return warehouse_copy


def replies(warehouse: Warehouse) -> DataFrame:
    """Return contacts with an inbound message, flagged ``engaged``, with their first reply time.

    Messages join to contacts through the conversation; the message's own contact is ignored.
    """
    return (
        get_conversation_activity(warehouse, is_inbound())
        .filter(F.col("inbound") > 0)
        .join(_get_conversation_contacts(warehouse), "conversation_id")
        .groupBy("contact_id")
        .agg(F.min("first_inbound_utc").alias("first_engaged_utc"))
        .withColumn("engaged", F.lit(True))
    )


def get_lenient_replies(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Return contacts who ``replied``, using the lenient rule for possibly incomplete data.

    The direction must be exactly ``inbound``. If a message's conversation is unknown or has no
    contact, fall back to the message's own contact.
    """
    inbound = messages.filter(F.col("direction") == "inbound")
    senders = inbound.select(
        "conversation_id", F.col("contact_id").alias("sender_id")
    ).distinct()
    conv_contacts = conversations.filter(F.col("contact_id") != "").select(
        "conversation_id", "contact_id"
    )
    joined = join_skewed(
        senders, conv_contacts, "conversation_id", ["sender_id"], "left"
    )
    contact_id = F.coalesce("contact_id", "sender_id").alias("contact_id")
    return joined.select(contact_id).distinct().withColumn("replied", F.lit(True))


def count_messages_per_contact(
    warehouse: Warehouse, activity: DataFrame, *count_cols: str
) -> DataFrame:
    """Count each contact's conversations in ``activity`` as ``convs``, and sum ``count_cols``."""
    return (
        activity.join(_get_conversation_contacts(warehouse), "conversation_id")
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("convs"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )


def aggregate_bookings(appointments: DataFrame) -> DataFrame:
    """Return ``booked`` and ``showed`` flags per contact, with the earliest time of each."""
    return appointments.groupBy("contact_id").agg(
        F.lit(True).alias("booked"),
        F.bool_or(has_showed()).alias("showed"),
        F.min("date_added_utc").alias("first_booked_utc"),
        F.min(F.when(has_showed(), F.col("start_time_utc"))).alias("first_showed_utc"),
    )


def deals(opportunities: DataFrame) -> DataFrame:
    """Aggregate deals per contact: win count, won value, and earliest open and win times."""
    won = is_won()
    return opportunities.groupBy("contact_id").agg(
        F.lit(True).alias("has_deal"),
        F.count_if(won).alias("wins"),
        F.sum(F.when(won, F.col("monetary_value"))).alias("won_value"),
        F.min("date_added_utc").alias("first_opp_utc"),
        F.min(F.when(won, F.col("date_closed_utc"))).alias("first_won_utc"),
    )


def get_agent_names(
    warehouse: Warehouse, join_key: str = "assigned_to_user_id"
) -> DataFrame:
    """Return a lookup from user id, renamed to ``join_key``, to the user's name as ``agent``."""
    return warehouse.users.select("user_id", "full_name").toDF(join_key, "agent")


def get_contact_owners(warehouse: Warehouse) -> DataFrame:
    return warehouse.contacts.select("contact_id", "assigned_to_user_id")


def _get_conversation_contacts(warehouse: Warehouse) -> DataFrame:
    return warehouse.conversations.select("conversation_id", "contact_id")
