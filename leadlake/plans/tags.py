"""Reports on contact tags, which usually identify a lead's source list or campaign."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm, text
from leadlake.functions.rates import percent, rounded_percent, total
from leadlake.operators import itemsets, quantiles
from leadlake.operators.joins import with_totals
from leadlake.operators.ranking import add_row_numbers, top_k
from leadlake.params import REPORT_TIME, clamp, validate_choice
from leadlake.plans import facts, views
from leadlake.warehouse import Warehouse

TAG_MEASURES = (
    "contacts",
    "engaged_contacts",
    "opps_contacts",
    "won_opps",
    "won_value",
    "engaged_pct",
    "win_pct",
)

# Tags that identify purchased lead lists.
PURCHASED_LISTS = tuple(f"list {letter}" for letter in string.ascii_lowercase[:15])
# Lower bound of the dashboard's contact count slider; higher thresholds filter the stored rows.
MIN_CONTACTS_PER_TAG = 50


def compute_tag_reach(warehouse: Warehouse) -> DataFrame:
    """Count total and engaged contacts per tag, as in the tag view but without joining deals."""
    contacts = warehouse.contacts.join(facts.replies(warehouse), "contact_id", "left")
    return (
        facts.explode_tags(contacts)
        .groupBy("tag_slug")
        .agg(
            F.count("*").alias("contacts"), F.count("engaged").alias("engaged_contacts")
        )
    )


def new_leads_by_tag(warehouse: Warehouse, days: int = 7, limit: int = 15) -> DataFrame:
    """Return the most frequent tags among leads created in the last ``days`` days."""
    recent_contacts = warehouse.recent(model.CONTACTS, days)
    tag_counts = (
        facts.explode_tags(recent_contacts)
        .groupBy("tag_slug")
        .agg(F.count("*").alias("new_leads"))
    )
    return top_k(tag_counts, [F.desc("new_leads"), "tag_slug"], limit, "tag_rank")


def best_tags(
    warehouse: Warehouse, min_contacts: int = 500, limit: int = 10
) -> DataFrame:
    """Return the top tags by reply rate among those with at least ``min_contacts`` contacts."""
    eligible_tags = compute_tag_reach(warehouse).filter(
        F.col("contacts") >= min_contacts
    )
    top_tags = top_k(eligible_tags, _reply_rate_order(), limit, "tag_rank")
    return top_tags.withColumn(
        "eng_pct", rounded_percent("engaged_contacts", "contacts")
    )


def dead_lists(warehouse: Warehouse, min_contacts: int = 1_000) -> DataFrame:
    """Return tags with no replies, flagging those with at least ``min_contacts`` as dead lists."""
    unengaged_tags = compute_tag_reach(warehouse).filter(F.col("engaged_contacts") == 0)
    meets_min_contacts = F.col("contacts") >= min_contacts
    return unengaged_tags.select(
        "tag_slug", "contacts", meets_min_contacts.alias("is_dead_list")
    )


def reply_rate_by_tag(
    warehouse: Warehouse, tags: Collection[str], limit: int = 20
) -> DataFrame:
    """Rank the given tags, such as those of purchased lists, by descending reply rate."""
    slugs = [
        tag.lower().strip(" ") for tag in ([tags] if isinstance(tags, str) else tags)
    ]
    reply_rates = (
        compute_tag_reach(warehouse)
        .filter(F.col("tag_slug").isin(slugs))
        .toDF("tag_slug", "leads", "engaged")
        .withColumn("eng_pct", rounded_percent("engaged", "leads"))
    )
    ranked_tags = top_k(reply_rates, [F.desc("eng_pct"), "tag_slug"], limit, "tag_rank")
    return ranked_tags.select("tag_slug", "tag_rank", "leads", "engaged", "eng_pct")


def rank_tags(
    warehouse: Warehouse, order_by: str = "contacts", limit: int = 25
) -> DataFrame:
    """Return the top tags by the ``order_by`` measure."""
    sort_order = [
        F.desc(validate_choice(order_by, TAG_MEASURES, "order_by")),
        "tag_slug",
    ]
    return top_k(
        views.tag_engagement(warehouse), sort_order, clamp(limit, 200), "tag_rank"
    )


def tag_performance(warehouse: Warehouse, min_contacts: int = 500) -> DataFrame:
    """Compute reply rate and wins per tag, with the overall median rate and dead tag count.

    Only tags with at least ``min_contacts`` contacts are included. A tag counts as dead when its
    reply rate rounds to 0, to match the value displayed on the dashboard.
    """
    eligible_tags = views.tag_engagement(warehouse).filter(
        F.col("contacts") >= min_contacts
    )
    reply_rate = rounded_percent("engaged_contacts", "contacts")
    ranked_tags = add_row_numbers(
        eligible_tags, _reply_rate_order(), "tag_rank"
    ).select(
        "tag_slug",
        F.col("tag_rank").cast("int"),
        "contacts",
        "engaged_contacts",
        reply_rate.alias("eng_pct"),
        "won_opps",
        "won_value",
        (reply_rate == 0).alias("is_dead"),
    )
    rates_bps = ranked_tags.select(
        F.round(F.col("eng_pct") * 100).cast("long").alias("hundredths")
    )
    summary = quantiles.compute_cumulative_counts(rates_bps, "hundredths").agg(
        total("copies").alias("tags_shown"),
        total(F.when(F.col("hundredths") == 0, F.col("copies"))).alias("dead_tags"),
        (quantiles.median("hundredths") / 100).alias("median_eng_pct"),
    )
    return with_totals(ranked_tags, summary)


def tag_extremes(
    warehouse: Warehouse, min_contacts: int = 200, limit: int = 30
) -> DataFrame:
    """Return the top and bottom tags by reply rate, using the lenient pre-load reply rule."""
    replies = facts.get_lenient_replies(warehouse.conversations, warehouse.messages)
    reply_rates = (
        facts.explode_tags(warehouse.contacts.join(replies, "contact_id", "left"))
        .groupBy("tag_slug")
        .agg(F.count("*").alias("contacts"), F.count("replied").alias("engaged"))
        .filter(F.col("contacts") >= min_contacts)
        .withColumn("engaged_pct", percent("engaged", "contacts"))
    )
    sort_orders = {"top": F.desc("engaged_pct"), "bottom": F.asc("engaged_pct")}
    top_tags, bottom_tags = (
        top_k(reply_rates, [sort_order, "tag_slug"], limit, "tag_rank").select(
            F.lit(side).alias("side"), "*"
        )
        for side, sort_order in sort_orders.items()
    )
    return top_tags.unionByName(bottom_tags)


def tag_cooccurrence(
    warehouse: Warehouse, min_count: int = 1_000, limit: int = 15
) -> DataFrame:
    """Return the tag pairs that co-occur most often on the same contact."""
    baskets = warehouse.contacts.select(crm.tag_slugs().alias("items"))
    pairs = itemsets.find_top_pairs(baskets, limit, min_count)
    return pairs.toDF("pair_rank", "tag_a", "tag_b", "both_count")


def frequent_tag_sets(warehouse: Warehouse, min_share: float = 0.02) -> DataFrame:
    """Find all frequent tag itemsets and count the engaged contacts for each.

    ``min_share`` is the minimum support, as a fraction of tagged contacts. The result shows which
    lists overlap and which segments reply.
    """
    baskets = warehouse.contacts.join(
        facts.replies(warehouse), "contact_id", "left"
    ).select(
        crm.tag_slugs().alias("items"),
        F.isnotnull("engaged").cast("long").alias("engaged_contacts"),
    )
    return itemsets.find_frequent_itemsets(
        baskets, min_share, ["engaged_contacts"]
    ).select(
        F.array_join("items", "|").alias("tag_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("contacts"),
        "engaged_contacts",
    )


def build_tag_catalogue(warehouse: Warehouse) -> DataFrame:
    """Build a catalogue of each tag's first spelling, usage count, and first and last seen times.

    ``tag_id`` replaces punctuation with dashes, so it merges more spellings than ``tag_slug``
    and the two must not be joined. Raw tags are aggregated before normalization so that each
    distinct spelling is cleaned only once.
    """
    raw_tags = warehouse.contacts.select(
        "contact_id",
        "date_added_utc",
        F.posexplode(F.split("tag_list", r"\|")).alias("position", "spelling"),
    )
    spelling_stats = raw_tags.groupBy("spelling").agg(
        F.count("*").alias("uses"),
        F.min(F.struct("contact_id", "position")).alias("first_use"),
        F.min("date_added_utc").alias("first_seen"),
        F.max("date_added_utc").alias("last_seen"),
    )
    normalized_name = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]", "-")
    catalogue = (
        spelling_stats.withColumn("name", text.clean_text(F.col("spelling")))
        .withColumn("tag_id", F.btrim(normalized_name, F.lit("-")))
        .filter(F.col("tag_id") != "")
        .groupBy("tag_id")
        .agg(
            F.min_by("name", "first_use").alias("tag_name"),
            F.sum("uses").alias("contacts_count"),
            F.min("first_seen").alias("first_seen_at_utc"),
            F.max("last_seen").alias("last_seen_at_utc"),
        )
    )
    return add_row_numbers(
        catalogue, [F.desc("contacts_count"), "tag_id"], "usage_rank"
    )


def get_top_tags(catalogue: DataFrame, limit: int = 30) -> DataFrame:
    """Return a catalogue's most used tags, with its total distinct tags and tag assignments."""
    totals = catalogue.agg(
        F.count("*").alias("distinct_tags"),
        F.sum("contacts_count").alias("attachments"),
    )
    ranked_tags = catalogue.select("usage_rank", "tag_id", "tag_name", "contacts_count")
    return with_totals(ranked_tags.orderBy("usage_rank").limit(limit), totals)


def tag_usage(warehouse: Warehouse, limit: int = 30) -> DataFrame:
    """Return the most used tags, with the total number of distinct tags and tag assignments."""
    return get_top_tags(build_tag_catalogue(warehouse), limit)


def _reply_rate_order() -> list[Column | str]:
    return [percent("engaged_contacts", "contacts").desc(), "tag_slug"]


def run_new_leads_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent tags among leads created in the last 7 days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return new_leads_by_tag(warehouse)


def run_best_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 large lead lists with the highest reply rates."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return best_tags(warehouse)


def run_dead_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead lists with no replies from any contact."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return dead_lists(warehouse)


def run_rank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 tags by contact count."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return rank_tags(warehouse)


def run_tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply rate and wins for every tag that the dashboard can display."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return tag_performance(warehouse, MIN_CONTACTS_PER_TAG)


def run_reply_rate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply rates for the purchased lead lists."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return reply_rate_by_tag(warehouse, PURCHASED_LISTS)


def run_tag_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 and bottom 30 tags by reply rate."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return tag_extremes(warehouse)


def run_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most used tags and the size of the tag catalogue."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return tag_usage(warehouse)


def run_tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 tag pairs that co-occur most often on the same contact."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return tag_cooccurrence(warehouse)


def run_frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag itemsets with at least 2% support among tagged contacts."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return frequent_tag_sets(warehouse)
