"""Compute multiple reports from one warehouse snapshot and materialize them as tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlake import model
from leadlake.params import REPORT_TIME
from leadlake.plans import (
    agents,
    deals,
    facts,
    funnel,
    messaging,
    profiles,
    responses,
    tags,
)
from leadlake.session import (
    map_concurrently,
    create_local_df,
    new_scratch_path,
    temporary_stages,
)
from leadlake.sources.tables import StoredTable, VersionedFolder
from leadlake.warehouse import Warehouse

log = logging.getLogger(__name__)

Report = Callable[[Warehouse], DataFrame]

DASHBOARD_PAGES: dict[str, dict[str, Report]] = {
    "home": {
        "kpi_totals": profiles.kpi_totals,
        "daily_lead_trend": funnel.daily_lead_trend,
        "response_sla": responses.response_sla,
        "activity_decay_summary": funnel.activity_decay_summary,
    },
    "funnel": {"funnel_window": funnel.funnel_window},
    "agents": {"agent_directory": agents.agent_directory},
    "engagement": {
        "response_sla": responses.response_sla,
        "heatmap_matrix": messaging.heatmap_matrix,
        "hourly_message_totals": messaging.hourly_message_totals,
    },
    "tags": {
        "tag_performance": partial(
            tags.tag_performance, min_contacts=tags.MIN_CONTACTS_PER_TAG
        ),
    },
    "boards": {
        "board_overview": deals.board_overview,
        "opportunities_by_stage": deals.opportunities_by_stage,
        "wins_ledger": deals.wins_ledger,
    },
}


def executive_reports(list_tags: Collection[str]) -> dict[str, Report]:
    """Return the executive reports in numbered order. ``list_tags`` identify purchased lists."""
    return {
        "deal_snapshot": deals.deal_snapshot,
        "opportunities_by_stage": deals.opportunities_by_stage,
        "new_leads_by_tag": tags.new_leads_by_tag,
        "rank_agents": agents.rank_agents,
        "response_sla": responses.response_sla,
        "stale_leads_by_agent": agents.stale_leads_by_agent,
        "best_tags": tags.best_tags,
        "dead_lists": tags.dead_lists,
        "recent_cohorts": funnel.recent_cohorts,
        "hourly_message_totals": messaging.hourly_message_totals,
        "awaiting_reply": responses.awaiting_reply,
        "stale_opportunities": deals.stale_opportunities,
        "daily_lead_trend": funnel.daily_lead_trend,
        "reply_rate_by_tag": partial(tags.reply_rate_by_tag, tags=list_tags),
        "agent_throughput": agents.agent_throughput,
        "wins_ledger": deals.wins_ledger,
        "conversion_stage_map": deals.conversion_stage_map,
        "phone_quality": profiles.phone_quality,
        "tag_cooccurrence": tags.tag_cooccurrence,
        "sms_touch_histogram": messaging.sms_touch_histogram,
    }


@dataclass(frozen=True)
class ReportResult:
    rows: int
    seconds: float


def write_executive_reports(
    warehouse: Warehouse,
    folder: str,
    list_tags: Collection[str],
    only: int | None = None,
) -> DataFrame:
    """Write each executive report to its own table, or just the report numbered ``only``.

    Returns each report's number, name, ``row_count`` and ``seconds``.
    """
    reports = executive_reports(list_tags)
    names_by_number = dict(enumerate(reports, start=1))
    if only is not None:
        if only not in names_by_number:
            raise ValueError(
                f"reports are numbered 1 to {len(names_by_number)}; got {only}"
            )
        names_by_number = {only: names_by_number[only]}
    results = _write_reports(
        warehouse, {name: reports[name] for name in names_by_number.values()}, folder
    )
    return create_local_df(
        warehouse.spark,
        [
            (number, name, results[name].rows, results[name].seconds)
            for number, name in names_by_number.items()
        ],
        "report_no int, report string, row_count bigint, seconds double",
    )


def refresh_dashboard_datasets(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite all materialized dashboard datasets, so that viewers never scan the warehouse.

    Datasets shared by several pages are written once. Returns the row count per page and dataset.
    """
    datasets = {
        name: report
        for page in DASHBOARD_PAGES.values()
        for name, report in page.items()
    }
    results = _write_reports(warehouse, datasets, folder)
    row_counts = [
        (page, name, results[name].rows)
        for page, names in DASHBOARD_PAGES.items()
        for name in names
    ]
    return create_local_df(
        warehouse.spark, row_counts, "page string, dataset string, row_count bigint"
    )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of a report or dashboard dataset."""
    report_folder = VersionedFolder(spark, f"{folder}/{name}")
    if not (batches := report_folder.current().batches):
        raise FileNotFoundError(f"there is no report at {report_folder.path}")
    return spark.read.parquet(*report_folder.paths(batches))


def _write_reports(
    warehouse: Warehouse, reports: Mapping[str, Report], folder: str
) -> dict[str, ReportResult]:
    """Write reports concurrently, sharing one snapshot and per-conversation message aggregate."""
    spark = warehouse.spark
    run_start_time = time.perf_counter()
    # Open every table up front to pin the snapshot that all reports read.
    for table in model.CORE_TABLES:
        warehouse.rows(table)

    def write_report(name: str) -> ReportResult:
        start_time = time.perf_counter()
        report_df = reports[name](snapshot)
        written = StoredTable(spark, f"{folder}/{name}", report_df.schema).replace(
            report_df
        )
        result = ReportResult(written.count, time.perf_counter() - start_time)
        log.info("%s: %d rows in %.1f s", name, result.rows, result.seconds)
        return result

    with temporary_stages(spark):
        snapshot = (
            facts.with_conversation_activity(warehouse)
            if len(reports) > 1
            else warehouse
        )
        # Cache the per-tag reach that several reports share. It is computed lazily on first use.
        tag_reach = tags.compute_tag_reach(snapshot).persist()
        try:
            results = map_concurrently(spark, write_report, reports)
        finally:
            tag_reach.unpersist()
    log.info("%d reports in %.1f s", len(reports), time.perf_counter() - run_start_time)
    return dict(zip(reports, results, strict=True))


def run_executive_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twenty executive reports and return the row count of each."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    folder = new_scratch_path(spark, "executive")
    stats_df = write_executive_reports(warehouse, folder, tags.PURCHASED_LISTS)
    return stats_df.drop("seconds")


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datasets for all dashboard pages and return the row count of each."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    folder = new_scratch_path(spark, "dashboard")
    return refresh_dashboard_datasets(warehouse, folder)
