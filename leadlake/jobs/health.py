"""Post-load health checks that verify every table and view can be queried and fully read."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.errors import JobError
from leadlake.functions import crm, times
from leadlake.operators.ranking import top_k
from leadlake.params import REPORT_TIME
from leadlake.plans import facts, views
from leadlake.session import (
    Result,
    map_concurrently,
    create_local_df,
    stage,
    temporary_stages,
)
from leadlake.warehouse import Warehouse

log = logging.getLogger(__name__)

HEALTH_SCHEMA = "object_name string, kind string, row_count bigint, latest_extracted_at_utc timestamp"
SAMPLE_SCHEMA = "view_name string, row_no int, label string, measure double, extra double, view_rows bigint"

_TABLES = {
    **{table.name: partial(Warehouse.rows, table=table) for table in model.CORE_TABLES},
    model.CONTACT_TAGS.name: views.stored_contact_tags,
}


def warehouse_health(warehouse: Warehouse, views_only: bool = False) -> DataFrame:
    """Return the row count of every table and view, and each table's latest extraction time.

    Every object is checked even if one fails; the resulting error lists all that failed.
    """
    readers = views.VIEWS if views_only else _TABLES | views.VIEWS

    def collect_metrics(name: str) -> tuple:
        df = readers[name](snapshot)
        has_lineage = "extracted_at_utc" in df.columns
        latest = (
            F.unix_micros(F.max("extracted_at_utc")) if has_lineage else F.lit(None)
        )
        # With only a count, Spark would prune every column and eliminate most of a view's joins.
        checksum = F.bit_xor(F.xxhash64(*df.columns))
        row_count, micros, _ = df.agg(F.count("*"), latest, checksum).first()
        extracted_at = None if micros is None else times.instant_of(micros)
        return name, "view" if name in views.VIEWS else "table", row_count, extracted_at

    with temporary_stages(warehouse.spark):
        snapshot = _with_shared_journeys(_with_shared_threads(warehouse))
        return create_local_df(
            snapshot.spark,
            _run_all_checks(snapshot.spark, collect_metrics, readers),
            HEALTH_SCHEMA,
        )


def check_views(warehouse: Warehouse) -> DataFrame:
    """Run :func:`warehouse_health` on the views only."""
    return warehouse_health(warehouse, views_only=True)


@dataclass(frozen=True)
class _SampleSpec:
    """Which rows to sample from a view. Without a ``measure``, rows are counted per label."""

    size: int
    label: list[str]
    measure: str | None = None
    extra: str | None = None
    first_by: Column | None = None
    among: Column | None = None


def smoke_check_views(warehouse: Warehouse) -> DataFrame:
    """Materialize every view and return its row count and a few sample rows for manual review.

    Sample rows have a ``label``, a ``measure`` and an optional ``extra`` measure. An empty sample
    yields one placeholder row with ``row_no`` 0. Failures are handled as in
    :func:`warehouse_health`.
    """
    sample_specs = {
        "daily_lead_funnel": _SampleSpec(
            3,
            ["lead_date", "lead_source"],
            "leads_created",
            "opps_won",
            F.desc("lead_date"),
        ),
        "funnel_cohorts": _SampleSpec(
            5, ["lead_week"], "leads_in_cohort", "won_90d", F.desc("lead_week")
        ),
        "agent_leaderboard": _SampleSpec(
            5, ["user_id"], "leads_assigned", "reply_rate_pct"
        ),
        "lead_source_roi": _SampleSpec(5, ["lead_source"], "leads_total", "value_won"),
        "response_times": _SampleSpec(
            len(crm.RESPONSE_BUCKETS.labels), ["response_bucket"]
        ),
        "message_heatmap": _SampleSpec(
            5, ["day_of_week", "hour_of_day"], "msg_count", among=crm.is_outbound()
        ),
        "tag_engagement": _SampleSpec(
            10, ["tag_slug"], "engaged_pct", "contacts", among=F.col("contacts") >= 500
        ),
        "activity_decay": _SampleSpec(
            len(crm.DECAY_BUCKETS.labels),
            ["decay_bucket"],
            first_by=crm.DECAY_BUCKETS.order("decay_bucket"),
        ),
    }

    def sample_view(name: str) -> list[tuple]:
        view = stage(views.VIEWS[name](snapshot))
        spec = sample_specs[name]
        df = view.rows if spec.among is None else view.rows.filter(spec.among)
        if spec.measure is None:
            df = df.groupBy(*spec.label).count()
        output_columns = {
            "label": F.concat_ws(
                "|", *(F.col(column).cast("string") for column in spec.label)
            ),
            "measure": F.col(spec.measure or "count").cast("double"),
            "extra": (F.col(spec.extra) if spec.extra else F.lit(None)).cast("double"),
        }
        order_by = [] if spec.first_by is None else [spec.first_by]
        order_by += [F.desc("measure"), "label"]
        top_rows = top_k(df.withColumns(output_columns), order_by, spec.size, "row_no")
        sample = top_rows.select("row_no", *output_columns).collect() or [
            (0, None, None, None)
        ]
        return [(name, *row, view.count) for row in sample]

    with temporary_stages(warehouse.spark):
        snapshot = _with_shared_journeys(_with_shared_threads(warehouse))
        samples = _run_all_checks(warehouse.spark, sample_view, sample_specs)
    return create_local_df(
        warehouse.spark, [row for rows in samples for row in rows], SAMPLE_SCHEMA
    )


def _with_shared_threads(warehouse: Warehouse) -> Warehouse:
    """Aggregate messages once for all views. On failure, each view is still tried on its own."""
    try:
        return facts.with_conversation_activity(warehouse)
    except Exception:
        log.exception("the messages cannot be added up")
        return warehouse


def _with_shared_journeys(warehouse: Warehouse) -> Warehouse:
    """Join contacts to their facts once for all views.

    A failure is not fatal, since a view may depend only on the facts that are still readable.
    """
    try:
        return views.with_lead_journeys(warehouse)
    except Exception:
        log.exception("the contacts cannot be joined to their facts")
        return warehouse


def _run_all_checks(
    spark: SparkSession, check: Callable[[str], Result], names: Collection[str]
) -> list[Result]:
    """Run ``check`` on every named object, then raise a single error if any of them failed."""

    def try_check(name: str) -> Result | None:
        try:
            return check(name)
        except Exception:
            log.exception("%s does not answer", name)
            return None

    results = map_concurrently(spark, try_check, names)
    if failed := [
        name for name, result in zip(names, results, strict=True) if result is None
    ]:
        raise JobError(f"these do not answer: {', '.join(failed)}")
    return results


def run_smoke_check_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that all eight views are readable and return a sample of each."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return smoke_check_views(warehouse)


def run_warehouse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and freshness of every table and view."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return warehouse_health(warehouse)
