"""Jobs that build the contact-tag bridge table, the tag catalogue and campaign audiences."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions.crm import DECAY_BUCKETS
from leadlake.params import REPORT_TIME, validate_choice
from leadlake.plans import facts, tags, views
from leadlake.session import new_scratch_path
from leadlake.sources.entities import with_lineage
from leadlake.sources.exports import ExportFolder
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import StoredTable
from leadlake.summaries.base import Summary
from leadlake.warehouse import Warehouse, WarehouseStore

log = logging.getLogger(__name__)


class TagBridge(Summary):
    """The contact-tag bridge table, updated incrementally on append and rebuilt after a merge."""

    def __init__(self, store: WarehouseStore):
        super().__init__(store.table(model.CONTACTS), store.derived(model.CONTACT_TAGS))

    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        written = self.stored.replace(facts.explode_tags(source.read()), covers=covers)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows", model.CONTACT_TAGS.name, written.count)

    def _fold(
        self, appended_df: DataFrame, source: PartitionedTable, covers: int
    ) -> None:
        self.stored.append(facts.explode_tags(appended_df), covers=covers)


def build_contact_tags(store: WarehouseStore) -> DataFrame:
    """Rebuild and return the contact-tag bridge table."""
    bridge = TagBridge(store)
    bridge.rebuild()
    return bridge.stored.read()


def build_tag_taxonomy(warehouse: Warehouse, exports: ExportFolder) -> DataFrame:
    """Write the tag catalogue as one audited file with a manifest, and return it."""
    catalogue_df = tags.build_tag_catalogue(warehouse)
    timestamped_df = catalogue_df.withColumn("extracted_at_utc", F.lit(warehouse.as_of))
    export_df = with_lineage(timestamped_df, model.TAGS).orderBy("usage_rank")
    exports.write(export_df, model.TAGS, shard_size=None)
    exports.seal({model.TAGS.entity: warehouse.as_of}, shard_size=None)

    if top_tags := tags.get_top_tags(catalogue_df).collect():
        log.info(
            "%d distinct tags, %d attachments; most used: %s",
            top_tags[0].distinct_tags,
            top_tags[0].attachments,
            ", ".join(f"{tag.tag_name} ({tag.contacts_count})" for tag in top_tags),
        )
    return catalogue_df


def build_reengagement_audience(
    store: WarehouseStore,
    folder: str,
    include_tags: Collection[str],
    exclude_tags: Collection[str] = (),
    buckets: Collection[str] = ("Cold", "Dormant"),
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Write and return stale contacts with any of ``include_tags`` and none of ``exclude_tags``.

    Tags are read from the bridge table, which is built if missing. The audience overwrites
    ``<folder>/audience``, and the contact count per owner is written to ``<folder>/owners``.
    """
    for bucket in buckets:
        validate_choice(bucket, DECAY_BUCKETS.labels, "a bucket")
    try:
        bridge_df = store.table(model.CONTACT_TAGS).read()
    except FileNotFoundError:
        bridge_df = build_contact_tags(store)

    is_included, is_excluded = (
        F.col("tag_slug").isin([tag.lower().strip(" ") for tag in tag_names])
        for tag_names in (include_tags, exclude_tags)
    )
    matched_tags = F.array_join(F.sort_array(F.collect_set("tag_slug")), "|")
    tagged_df = (
        bridge_df.filter(is_included | is_excluded)
        .groupBy("contact_id")
        .agg(matched_tags.alias("matched_tags"), F.bool_or(is_excluded).alias("barred"))
        .filter(~F.col("barred"))
        .drop("barred")
    )
    stale_df = views.activity_decay(store.snapshot(as_of)).filter(
        F.col("decay_bucket").isin(*buckets)
    )
    eligible_df = stale_df.join(tagged_df, "contact_id")

    audience = StoredTable(
        store.spark, f"{folder}/audience", eligible_df.schema
    ).replace(eligible_df)
    owners_df = audience.rows.groupBy("assigned_to_user_id").agg(
        F.count("*").alias("contacts")
    )
    written_owners = StoredTable(
        store.spark, f"{folder}/owners", owners_df.schema
    ).replace(owners_df)
    log.info(
        "%d contacts of %d owners: see %s/owners",
        audience.count,
        written_owners.count,
        folder,
    )
    return audience.rows


def run_build_contact_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the contact-tag bridge table."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    return build_contact_tags(store)


def run_build_tag_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tag catalogue as an audited file, and return it."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return build_tag_taxonomy(warehouse, exports)


def run_reengagement_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cold or dormant homeowner and follow-up contacts, excluding do-not-call."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    folder = new_scratch_path(spark, "audience")
    include_tags = ["homeowner", "follow up"]
    exclude_tags = ["do not call"]
    return build_reengagement_audience(
        store, folder, include_tags, exclude_tags, as_of=REPORT_TIME
    )
