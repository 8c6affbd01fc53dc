"""Suggest candidate contacts for conversations that are not linked to a known contact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import strip
from leadlake.operators.joins import join_skewed
from leadlake.session import new_scratch_path, stage
from leadlake.sources.tables import StoredTable
from leadlake.summaries.contacts import ContactIndex
from leadlake.warehouse import WarehouseStore

log = logging.getLogger(__name__)

# Denormalized contact columns on a conversation, used as search terms.
MATCH_COLUMNS = ["contact_name", "contact_email", "contact_phone"]


def match_unlinked_conversations(
    store: WarehouseStore, path: str, limit: int = 10
) -> DataFrame:
    """Write and return the newest contacts matching each search term of each unlinked conversation.

    A conversation is unlinked if it references no known contact. The search index is built if it
    is missing or stale, and persisted for later searches. Conversations are not modified.
    """
    snapshot = store.snapshot()
    index = ContactIndex(store)
    index.refresh()
    contact_ids = snapshot.contacts.select("contact_id")
    conversations = snapshot.conversations
    unlinked = join_skewed(
        conversations, contact_ids, "contact_id", ["conversation_id"], "left_anti"
    )
    search_terms = (
        unlinked.unpivot("conversation_id", MATCH_COLUMNS, "searched_by", "search_text")
        .withColumn("search_text", strip(F.col("search_text")))
        .filter(F.col("search_text") != "")
    )
    matches = index.search(stage(search_terms).rows, limit)
    key_columns = ["conversation_id", "searched_by", "row_no"]
    candidates = matches.select(*key_columns, *matches.drop(*key_columns).columns)
    written = StoredTable(store.spark, path, candidates.schema).replace(candidates)
    log.info("%s: %d rows of candidates", path, written.count)
    return written.rows


def run_match_unlinked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate contacts for every conversation without a known contact."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    return match_unlinked_conversations(store, new_scratch_path(spark, "candidates"))
