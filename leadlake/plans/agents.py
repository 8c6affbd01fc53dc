"""Sales agent performance reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import crm
from leadlake.functions.rates import rounded_percent, rounded_ratio
from leadlake.operators.joins import with_totals
from leadlake.operators.ranking import mark_top_k, top_k
from leadlake.params import REPORT_TIME, clamp, validate_choice
from leadlake.plans import facts, views
from leadlake.session import checkpoint
from leadlake.warehouse import Warehouse

RANKED_MEASURES = (
    "leads_assigned",
    "leads_last30",
    "msgs_outbound",
    "msgs_out_last7",
    "reply_rate_pct",
    "opps_total",
    "opps_won",
    "opps_lost",
    "value_open",
    "value_won",
)
SORT_MEASURES = (*RANKED_MEASURES, "appts_booked")

# Default rankings, mapping each metric to the number of agents to return.
DEFAULT_RANKING_LIMITS = {"opps_won": 20, "msgs_out_last7": 10}


def rank_agents(
    warehouse: Warehouse, rankings: Mapping[str, int] = DEFAULT_RANKING_LIMITS
) -> DataFrame:
    """Return the top agents, with their names, for each metric and limit in ``rankings``."""
    for metric in rankings:
        validate_choice(metric, SORT_MEASURES, "order_by")
    agents_df = views.agent_leaderboard(warehouse).join(
        facts.get_agent_names(warehouse, "user_id"), "user_id", "left"
    )
    leaderboard_df = checkpoint(agents_df) if len(rankings) > 1 else agents_df
    ranking_dfs = (
        top_k(
            leaderboard_df, [F.desc(metric), "user_id"], clamp(limit, 100), "agent_rank"
        ).select(
            F.lit(metric).alias("order_by"),
            "agent_rank",
            "user_id",
            "agent",
            *RANKED_MEASURES,
        )
        for metric, limit in rankings.items()
    )
    return reduce(DataFrame.unionByName, ranking_dfs)


def top_agents(
    warehouse: Warehouse, order_by: str = "opps_won", limit: int = 20
) -> DataFrame:
    """Return the top agents ranked by the ``order_by`` metric."""
    return rank_agents(warehouse, {order_by: limit})


def agent_directory(warehouse: Warehouse, most_active: int = 15) -> DataFrame:
    """List every owner with their name, metrics and team totals, ranking the most active."""
    users_df = warehouse.users.select("user_id", "full_name", "email")
    agents_df = checkpoint(
        views.agent_leaderboard(warehouse)
        .join(users_df, "user_id", "left")
        .select(
            *users_df.columns,
            "leads_assigned",
            "leads_last7",
            "leads_last30",
            "msgs_outbound",
            "msgs_inbound",
            "msgs_out_last7",
            rounded_percent("msgs_inbound", "msgs_outbound").alias("reply_rate_pct"),
            "appts_booked",
            "opps_total",
            "opps_won",
            "value_won",
        )
    )
    totals_df = agents_df.agg(
        F.count("*").alias("team_agents"),
        F.sum("leads_assigned").alias("team_leads"),
        F.sum("msgs_outbound").alias("team_outbound"),
        F.sum("msgs_out_last7").alias("team_out_last7"),
    )
    order_by = [F.desc("msgs_out_last7"), F.desc("leads_assigned"), "user_id"]
    return with_totals(
        mark_top_k(agents_df, ["user_id"], order_by, most_active, "activity_rank"),
        totals_df,
    )


def stale_leads_by_agent(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the agents with the most cold and dormant leads.

    Results are grouped by name, so agents with the same name are combined and all unknown owners
    form one null group.
    """
    owner_counts_df = (
        views.activity_decay(warehouse)
        .filter(F.col("assigned_to_user_id") != "")
        .groupBy("assigned_to_user_id")
        .agg(
            F.count_if(F.col("decay_bucket") == "Cold").alias("cold"),
            F.count_if(F.col("decay_bucket") == "Dormant").alias("dormant"),
            F.count("*").alias("total_assigned"),
        )
    )
    order_by = [(F.col("cold") + F.col("dormant")).desc(), "agent"]
    return top_k(
        _sum_by_agent_name(warehouse, owner_counts_df, "left"),
        order_by,
        limit,
        "agent_rank",
    )


def agent_throughput(warehouse: Warehouse, days: int = 7, limit: int = 10) -> DataFrame:
    """Rank known agents by messages sent in the last ``days`` days, with conversation counts."""
    outbound_col = f"outbound_{days}d"
    inbound_col = f"inbound_{days}d"
    recent_messages_df = warehouse.recent(model.MESSAGES, days)
    conversations_df = recent_messages_df.groupBy("conversation_id").agg(
        F.count_if(crm.is_outbound()).alias(outbound_col),
        F.count_if(crm.is_inbound()).alias(inbound_col),
    )
    # Each conversation has one contact and one owner, so conversation counts are additive.
    owner_counts_df = (
        facts.count_messages_per_contact(
            warehouse, conversations_df, outbound_col, inbound_col
        )
        .join(facts.get_contact_owners(warehouse), "contact_id")
        .groupBy("assigned_to_user_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("convs", outbound_col, inbound_col))
        )
    )
    agents_df = _sum_by_agent_name(warehouse, owner_counts_df, "inner").withColumn(
        "avg_outbound_per_day", rounded_ratio(outbound_col, F.lit(days), 1)
    )
    return top_k(agents_df, [F.desc(outbound_col), "agent"], limit, "agent_rank")


def _sum_by_agent_name(
    warehouse: Warehouse, owner_counts_df: DataFrame, how: str
) -> DataFrame:
    """Aggregate per-owner counts by agent name."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in owner_counts_df.columns
        if name != "assigned_to_user_id"
    ]
    joined_df = owner_counts_df.join(
        facts.get_agent_names(warehouse), "assigned_to_user_id", how
    )
    return joined_df.groupBy("agent").agg(*sum_exprs)


def run_rank_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top agents by deals won and by messages sent in the last seven days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return rank_agents(warehouse)


def run_agent_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every agent with their name, metrics and team totals, ranking the 15 most active."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return agent_directory(warehouse)


def run_stale_leads_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 agents with the most cold and dormant leads."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return stale_leads_by_agent(warehouse)


def run_agent_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 agents who sent the most messages in the last seven days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return agent_throughput(warehouse)
