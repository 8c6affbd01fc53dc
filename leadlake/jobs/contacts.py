"""Incrementally refresh contacts, their tag bridge and their search index from landed pulls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.jobs.load import with_outcomes
from leadlake.jobs.screening import validate_records
from leadlake.jobs.tags import TagBridge
from leadlake.operators import merge
from leadlake.params import as_utc
from leadlake.session import StagedDataset, map_concurrently, new_scratch_path, stage
from leadlake.sources.entities import ARRIVAL_ORDER, CONTACTS
from leadlake.sources.pages import get_pending_pull_times, read_pages
from leadlake.summaries.contacts import ContactIndex
from leadlake.warehouse import WarehouseStore

log = logging.getLogger(__name__)

KEY, PULL = model.CONTACTS.key, "extracted_at_utc"
# Maps each contact detail column to the column holding its value before the refresh.
PREVIOUS_VALUE_COLUMNS = {"email": "former_email", "phone": "former_phone"}


def refresh_contacts(pages: DataFrame, store: WarehouseStore) -> StagedDataset:
    """Upsert contacts from pulls newer than the watermark. Each pull must have fully landed.

    Uses each contact's first record in its latest pull, unless the stored row comes from that pull
    or a later one. The upsert and the watermark are committed atomically, so an interrupted run
    is safe to retry. The tag bridge and search index are then refreshed, if they exist.

    Returns the upserted rows, each with its ``outcome``, ``former_email`` and ``former_phone``.
    """
    target = store.table(model.CONTACTS)
    pages = pages.filter(F.col("entity") == CONTACTS.name)
    if watermark := target.current().notes.get("pull"):
        pages = pages.filter(F.col(PULL) > as_utc(watermark))
    checkpoint = {
        "pull": pull_time.isoformat()
        for pull_time in get_pending_pull_times(pages)[-1:]
    }

    validation = validate_records(CONTACTS.records(pages), model.CONTACTS)
    validation.set_aside(store)
    incoming = stage(
        merge.first_per_key(
            validation.accepted, KEY, [-F.unix_micros(PULL), *ARRIVAL_ORDER]
        )
    )
    existing_df = target.join(incoming.select(KEY), "left_semi").select(
        KEY, PULL, *PREVIOUS_VALUE_COLUMNS
    )
    existing_df = existing_df.withColumnsRenamed(
        PREVIOUS_VALUE_COLUMNS | {PULL: "former_pull"}
    )
    is_new = F.isnull("former_pull")
    outcome = F.when(is_new, merge.INSERTED).otherwise(merge.REPLACED)
    upserts = stage(
        incoming.rows.join(incoming.for_join(existing_df), KEY, "left")
        .filter(is_new | (F.col(PULL) > F.col("former_pull")))
        .select(
            *model.CONTACTS.columns,
            outcome.alias("outcome"),
            *PREVIOUS_VALUE_COLUMNS.values(),
        )
    )
    written = target.upsert(upserts.rows, KEY, **checkpoint)
    log.info("%d contacts merged from %d records", written.count, validation.read)

    summaries = [
        summary
        for summary in (TagBridge(store), ContactIndex(store))
        if summary.stored.exists()
    ]
    map_concurrently(store.spark, lambda summary: summary.refresh(), summaries)
    return StagedDataset(upserts.rows, written.count)


def run_refresh_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pulled contacts; return every contact labelled as kept, replaced or inserted."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    upserts = refresh_contacts(
        read_pages(spark, f"{data_dir}/api_pages.parquet"), store
    )
    return with_outcomes(store.table(model.CONTACTS), upserts.select(KEY, "outcome"))


def run_refresh_contact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact index, upsert the pulled contacts, and search by their emails and phones.

    The results reveal duplicate leads, and contacts that still have another's former email or phone.
    """
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    index = ContactIndex(store)
    index.refresh()
    upserts = refresh_contacts(
        read_pages(spark, f"{data_dir}/api_pages.parquet"), store
    )
    replaced_values = {
        previous: F.nullif(previous, current)
        for current, previous in PREVIOUS_VALUE_COLUMNS.items()
    }
    search_terms_df = (
        upserts.rows.withColumns(replaced_values | {"pulled_contact_id": F.col(KEY)})
        .unpivot(
            "pulled_contact_id",
            [*PREVIOUS_VALUE_COLUMNS, *replaced_values],
            "searched_by",
            "search_text",
        )
        .filter(F.col("search_text").rlike(r"[\p{L}\p{N}]"))
    )
    return index.search(search_terms_df, limit=3)
