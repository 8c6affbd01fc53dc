"""Registry of views and reports, with their display sort orders.

Reports return unsorted rows because sorting a large result requires a shuffle and is only needed
for display. :func:`sort_for_display` applies the sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.plans import (
    agents,
    deals,
    duplicates,
    funnel,
    lookups,
    messaging,
    profiles,
    responses,
    tags,
    views,
)

# Sort columns for each report; a "-" prefix means descending.
_DISPLAY_ORDERS: dict[Callable[..., DataFrame], str] = {
    views.daily_lead_funnel: "-lead_date -leads_created",
    views.funnel_cohorts: "-lead_week",
    views.agent_leaderboard: "-leads_assigned",
    views.lead_source_roi: "-leads_total",
    views.response_times: "-first_inbound_utc",
    views.message_heatmap: "-msg_count",
    views.tag_engagement: "-contacts",
    views.activity_decay: "-days_since_activity",
    profiles.kpi_totals: "",
    profiles.warehouse_summary: "",
    profiles.phone_quality: "",
    profiles.warehouse_top_values: "dimension value_rank",
    profiles.audit_warehouse_fields: "table_name column_name",
    profiles.orphaned_references: "-orphaned_rows",
    profiles.mask_personal_data: "",
    duplicates.duplicate_contact_groups: "-group_size group_id",
    funnel.daily_lead_trend: "-lead_date",
    funnel.funnel_by_date: "row_no",
    funnel.funnel_window: "lead_date -contacts",
    funnel.funnel_reconciliation: "-lead_date stage",
    funnel.recent_cohorts: "week_rank",
    funnel.rank_lead_sources: "source_rank",
    funnel.activity_decay_summary: "bucket_order",
    agents.rank_agents: "order_by agent_rank",
    agents.top_agents: "agent_rank",
    agents.agent_directory: "-leads_assigned",
    agents.stale_leads_by_agent: "agent_rank",
    agents.agent_throughput: "agent_rank",
    responses.response_sla: "bucket_order",
    responses.response_distribution: "",
    responses.median_response_times: "dimension -convs",
    responses.approx_response_percentiles: "month_start",
    responses.awaiting_reply: "row_no",
    messaging.sms_touch_histogram: "bucket_order",
    messaging.hourly_message_totals: "hour_of_day -msgs",
    messaging.message_types: "message_type",
    messaging.heatmap_matrix: "day_of_week",
    messaging.busiest_message_slots: "slot_rank",
    messaging.message_time_histograms: "axis slot",
    messaging.approx_heatmap_reach: "direction day_of_week hour_of_day",
    tags.new_leads_by_tag: "tag_rank",
    tags.best_tags: "tag_rank",
    tags.dead_lists: "-contacts",
    tags.rank_tags: "tag_rank",
    tags.tag_performance: "tag_rank",
    tags.reply_rate_by_tag: "tag_rank",
    tags.tag_extremes: "-side tag_rank",
    tags.tag_usage: "usage_rank",
    tags.tag_cooccurrence: "pair_rank",
    tags.frequent_tag_sets: "-contacts",
    deals.deal_snapshot: "-opps",
    deals.board_overview: "-opps",
    deals.opportunities_by_stage: "board_name stage_position",
    deals.stale_opportunities: "stage_rank",
    deals.wins_ledger: "ledger_no",
    deals.conversion_stage_map: "-total_opps",
    deals.deal_health: "-section -board_opps -opps",
    lookups.search: "row_no",
    lookups.search_opportunities: "row_no",
    lookups.search_users: "row_no",
    lookups.search_messages: "conversation_id row_no",
    lookups.search_boards: "board_name board_id stage_position",
    lookups.search_custom_fields: "model field_position",
    lookups.find_contact: "row_no",
    lookups.recent_conversations: "row_no",
    lookups.recent_messages: "row_no",
}

REPORTS = {report.__name__: report for report in _DISPLAY_ORDERS}


def sort_for_display(report_name: str, df: DataFrame) -> DataFrame:
    """Sort ``df`` by the named report's display order."""
    columns = _DISPLAY_ORDERS[REPORTS[report_name]].split()
    order_by = [
        F.desc(column[1:]) if column.startswith("-") else column for column in columns
    ]
    return df.orderBy(*order_by) if order_by else df
