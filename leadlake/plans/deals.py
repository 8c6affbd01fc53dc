"""Reports on deals and their boards and stages.

Deals are skewed by board (one board can hold half of them), so they are aggregated by id before
the join to names. Reports that group by name merge boards and stages with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import crm, times
from leadlake.functions.rates import MONEY_TOTAL, integer_divide, total
from leadlake.operators.joins import join_skewed, join_null_safe
from leadlake.operators.ranking import mark_top_k, add_row_numbers, top_k
from leadlake.operators.selection import matching
from leadlake.params import REPORT_TIME
from leadlake.plans import facts
from leadlake.session import StagedDataset, checkpoint
from leadlake.warehouse import Warehouse

# Maps each stage class to the keywords that are matched against the stage name.
STAGE_CLASSES = {
    "closed_stage": ("sold", "closed", "won"),
    "appointment_stage": ("appointment",),
    "respond_stage": ("respond", "reply"),
    "sms_stage": ("sms",),
}


def deal_snapshot(warehouse: Warehouse) -> DataFrame:
    """Count total and last-7-day deals by board and status. Unknown boards group under null."""
    counts = warehouse.opportunities.groupBy("board_id", "opp_status").agg(
        F.count("*").alias("opps"),
        F.count_if(warehouse.added_within(7)).alias("added_last_7d"),
    )
    return (
        counts.join(_board_names(warehouse), "board_id", "left")
        .groupBy("board_name", "opp_status")
        .agg(*_totals("opps", "added_last_7d"))
    )


def board_overview(warehouse: Warehouse) -> DataFrame:
    """Count stages and open, lost and won deals per board, including empty boards."""
    status_by_column = {f"{status}_opps": status for status in ("open", "lost", "won")}
    deal_counts = warehouse.opportunities.groupBy("board_id").agg(
        F.count("*").alias("opps"),
        *(
            F.count_if(crm.is_any_of("opp_status", status)).alias(name)
            for name, status in status_by_column.items()
        ),
    )
    stage_counts = warehouse.stages.groupBy("board_id").agg(
        F.count("*").alias("stages")
    )
    return (
        _board_names(warehouse)
        .join(stage_counts, "board_id", "left")
        .join(deal_counts, "board_id", "full")
        .groupBy("board_name")
        .agg(*_totals("stages", "opps", *status_by_column))
    )


def opportunities_by_stage(
    warehouse: Warehouse,
    board_name: str | None = None,
    status: str | None = None,
    bottlenecks: int = 10,
) -> DataFrame:
    """Aggregate deal count, value and idle time per known board and stage; rank the largest."""
    keys = ["board_name", "stage_name", "stage_position"]
    stage_totals = _stage_totals(
        warehouse, matching(warehouse.opportunities, opp_status=status)
    )
    stages = (
        matching(stage_totals, board_name=board_name)
        .groupBy(*keys)
        .agg(
            F.sum("deals").alias("opps"),
            F.sum("value").cast(MONEY_TOTAL).alias("total_value"),
            _mean_days_idle().alias("avg_days_idle"),
        )
    )
    order = [F.desc("opps"), *keys]
    return mark_top_k(checkpoint(stages), keys, order, bottlenecks, "bottleneck_rank")


def stale_opportunities(
    warehouse: Warehouse, days: int = 30, limit: int = 15
) -> DataFrame:
    """Return the stages with the most open deals that last changed stage over ``days`` days ago."""
    stale_deals = matching(warehouse.opportunities, opp_status="open").filter(
        F.col("date_last_stage_change_utc") < warehouse.days_ago(days)
    )
    stages = (
        _stage_totals(warehouse, stale_deals)
        .groupBy("board_name", "stage_name")
        .agg(
            F.sum("deals").alias("stale_opps"),
            _mean_days_idle().alias("avg_days_since_move"),
        )
    )
    return top_k(
        stages, [F.desc("stale_opps"), "board_name", "stage_name"], limit, "stage_rank"
    )


def conversion_stage_map(warehouse: Warehouse) -> DataFrame:
    """Count deals per board and stage class. A stage may match several classes, or none."""
    class_aggs = [
        total(
            F.when(F.lower("stage_name").rlike("|".join(keywords)), F.col("deals"))
        ).alias(name)
        for name, keywords in STAGE_CLASSES.items()
    ]
    stage_totals = _stage_totals(warehouse, warehouse.opportunities)
    return stage_totals.groupBy("board_name").agg(
        F.sum("deals").alias("total_opps"), *class_aggs
    )


def wins_ledger(warehouse: Warehouse) -> DataFrame:
    """Return every won deal, numbered latest first, with its agent, board and days to close."""
    won_deals = warehouse.opportunities.filter(crm.is_won()).select(
        "opportunity_id",
        "opp_name",
        "assigned_to_user_id",
        "board_id",
        "date_added_utc",
        "date_closed_utc",
    )
    latest_first = [
        F.coalesce("date_closed_utc", "date_added_utc").desc(),
        "opportunity_id",
    ]
    ledger = add_row_numbers(won_deals, latest_first, "ledger_no")
    agents = StagedDataset(facts.get_agent_names(warehouse))
    boards = StagedDataset(_board_names(warehouse))
    ledger = join_skewed(ledger, agents, "assigned_to_user_id", ["ledger_no"], "left")
    return join_skewed(ledger, boards, "board_id", ["ledger_no"], "left").select(
        "opportunity_id",
        "ledger_no",
        "opp_name",
        "agent",
        "board_name",
        "date_added_utc",
        "date_closed_utc",
        times.days_between("date_added_utc", "date_closed_utc").alias("days_to_close"),
    )


def deal_health(warehouse: Warehouse, fullest: int = 25) -> DataFrame:
    """Return status counts per board and the largest stages, by id, including orphaned deals."""
    counts = checkpoint(
        warehouse.opportunities.groupBy(
            "board_id",
            "stage_id",
            crm.default_if_empty("opp_status", "(empty)").alias("status"),
        ).agg(F.count("*").alias("opps"))
    )

    def build_section(name: str, item_col: str, default_board: str) -> DataFrame:
        items = counts.groupBy("board_id", F.col(item_col).alias("item")).agg(
            *_totals("opps")
        )
        return items.withColumns(
            {"section": F.lit(name), "unknown_board": F.lit(default_board)}
        )

    stage_names = warehouse.stages.select("stage_id", "stage_name")
    top_stages = (
        build_section("stage", "stage_id", "?")
        .orderBy(F.desc("opps"), "board_id", "item")
        .limit(fullest)
        .join(stage_names, F.col("item") == F.col("stage_id"), "left")
        .withColumn(
            "stage_name", F.nvl2("stage_id", "stage_name", F.lit("(unknown stage)"))
        )
    )
    statuses = build_section("status", "status", "(unknown pipeline)")
    sections = statuses.unionByName(top_stages, allowMissingColumns=True)
    board_totals = (
        counts.groupBy("board_id")
        .agg(F.sum("opps").alias("board_opps"))
        .join(
            _board_names(warehouse).withColumn("known", F.lit(True)), "board_id", "left"
        )
    )
    return join_null_safe(sections, board_totals, ["board_id"]).select(
        "section",
        "board_id",
        "item",
        F.nvl2("known", "board_name", "unknown_board").alias("board_name"),
        "stage_name",
        "opps",
        "board_opps",
    )


def _board_names(warehouse: Warehouse) -> DataFrame:
    return warehouse.boards.select("board_id", "board_name")


def _totals(*count_cols: str) -> list[Column]:
    return [total(name).alias(name) for name in count_cols]


def _stage_totals(warehouse: Warehouse, deals: DataFrame) -> DataFrame:
    """Aggregate ``deals`` by known board and stage. The stage need not belong to the board."""
    days_idle = times.days_between("date_last_stage_change_utc", F.lit(warehouse.as_of))
    counts = deals.groupBy("board_id", "stage_id").agg(
        F.count("*").alias("deals"),
        F.sum("monetary_value").alias("value"),
        F.sum(days_idle).alias("days_idle"),
        F.count(days_idle).alias("dated"),
    )
    stage_names = warehouse.stages.select("stage_id", "stage_name", "stage_position")
    return counts.join(_board_names(warehouse), "board_id").join(
        stage_names, "stage_id"
    )


def _mean_days_idle() -> Column:
    return integer_divide(F.sum("days_idle"), F.sum("dated"))


def run_deal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current deals by board and status, and those added in the last 7 days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return deal_snapshot(warehouse)


def run_board_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stages and open, lost and won deals for every board."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return board_overview(warehouse)


def run_opportunities_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal count, value and idle time per stage, and rank the top 10 bottlenecks."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return opportunities_by_stage(warehouse)


def run_stale_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 stages with the most open deals that last changed stage over 30 days ago."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return stale_opportunities(warehouse)


def run_wins_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every won deal, latest first, with its agent, board and days to close."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return wins_ledger(warehouse)


def run_conversion_stage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per board in SMS, response, appointment and closing stages."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return conversion_stage_map(warehouse)


def run_deal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts per board and the 25 largest stages, including orphaned deals."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return deal_health(warehouse)
