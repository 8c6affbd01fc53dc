"""Incrementally maintained summary tables that let jobs and reports avoid full warehouse scans.

=============  ====================================================================================
``keys``       key index used to identify the new rows in a batch
``threads``    per-conversation aggregates that supply all message data needed by the views
``reach``      mergeable hourly bitmaps for exact distinct counts of conversations and contacts
``contacts``   substring search index over contact names, emails and phone numbers
=============  ====================================================================================
"""

from __future__ import annotations

from datetime import datetime

from leadlake import model
from leadlake.summaries.contacts import ContactIndex
from leadlake.summaries.reach import ReachBitmaps
from leadlake.summaries.threads import ThreadSummaries
from leadlake.warehouse import Warehouse, WarehouseStore


def load_warehouse_with_summaries(
    store: WarehouseStore, as_of: datetime | str | None = None
) -> Warehouse:
    """Return a snapshot of the store that uses every up-to-date summary.

    Stale summaries are ignored, so reports return the same rows with or without them.
    """
    messages, contacts = (
        store.table(table).pinned() for table in (model.MESSAGES, model.CONTACTS)
    )
    warehouse = store.snapshot(
        as_of, {model.MESSAGES: messages, model.CONTACTS: contacts}
    )
    if (threads := ThreadSummaries(store)).covers(messages):
        warehouse.threads = threads.activity(warehouse)
    if (reach := ReachBitmaps(store)).covers(messages):
        warehouse.heatmap = reach.heatmap()
    if (index := ContactIndex(store)).covers(contacts):
        warehouse.contacts_like = index.contacts_like
    return warehouse
