"""Suffix index for substring search on contact name, email and phone without a full scan.

A contact is indexed under every second suffix of its values, truncated to 16 characters, along with
the preceding character (``lead``). Suffixes are stored sorted, so all matches for a query of up to
that length fall in two prefix ranges: one for the query, and one for the query without its first
character, which must then equal ``lead``. Longer queries and wildcard queries use the ranges of
their most selective substring. A search fetches only those candidates and verifies each match.

An updated contact gets a new document version and postings for its new values. Its old postings
remain, since verification filters out the false positives. Maintenance cost is therefore
proportional to the changes, until enough stale documents accumulate to trigger a rebuild.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions.crm import SEARCH_COLUMNS
from leadlake.functions.rates import total
from leadlake.functions.text import strip
from leadlake.operators.joins import join_skewed
from leadlake.operators.merge import last_per_key
from leadlake.operators.ranking import top_k_per_group
from leadlake.params import validate_positive
from leadlake.session import create_local_df, stage
from leadlake.sources.lookup import LookupTable, PrefixTable
from leadlake.sources.partitioned import PartitionedTable
from leadlake.summaries.base import Summary
from leadlake.warehouse import WarehouseStore

SUFFIX_LENGTH = 16
# Terminator appended to each value so that all values, even empty ones, share a suffix.
PADDING = "\x03"
# Longer posting lists are split into slices that tasks can read in parallel.
CONTACTS_PER_SLICE = 1_000
# Contacts indexed per task, sized so that their suffixes shuffle without spilling.
CONTACTS_PER_TASK = 50_000
# Maximum ratio of stale to current documents before the index is rebuilt.
MAX_STALE_RATIO = 0.5

MATCH_COLUMNS = ("contact_id", *SEARCH_COLUMNS)
DOCUMENT_COLUMNS = (
    *MATCH_COLUMNS,
    "lead_source",
    "city",
    "state_code",
    "assigned_to_user_id",
)


def _document_id() -> Column:
    """Hash ``contact_id`` to the fixed four-byte document ID used in posting lists.

    Contacts with colliding hashes are fetched together and separated by match verification.
    """
    return F.hash("contact_id").alias("card_no")


def _document_key(doc_id: Column) -> Column:
    return doc_id.cast("string").alias("card_key")


def _values(doc: Column) -> Column:
    """Return a document's lowercased searchable values, or an empty array for a null document."""
    return F.array_compact(F.array(*(F.lower(doc[name]) for name in SEARCH_COLUMNS)))


def _is_skippable_suffix(suffix: Column) -> Column:
    """Check whether a suffix starts with printable ASCII. All other suffixes are always indexed.

    This bounds how many queries share a prefix range, which would be too many in a script with
    thousands of characters.
    """
    return F.ascii(suffix).between(ord(" "), ord("~"))


def _build_postings(contacts: DataFrame, n_contacts: int, values: Column) -> DataFrame:
    """Build the postings that index each contact under the suffixes of its ``values``.

    Positions are counted from the end, so a skipped suffix is always followed by an indexed one.
    """
    n_partitions = max(1, math.ceil(n_contacts / CONTACTS_PER_TASK))
    value, start = F.col("value"), F.col("start")
    suffix = F.substring(value, start, SUFFIX_LENGTH)
    prev_char = F.when(start > 1, F.ascii(F.substring(value, start - 1, 1))).otherwise(
        0
    )
    return (
        contacts.select(_document_id(), F.explode(values).alias("value"))
        .withColumn("value", F.concat(value, F.lit(PADDING)))
        .repartition(n_partitions, "card_no")
        .select(
            "*",
            F.posexplode(F.sequence(F.length(value), F.lit(1))).alias(
                "from_end", "start"
            ),
        )
        .filter((F.col("from_end") % 2 == 0) | ~_is_skippable_suffix(suffix))
        .select(suffix.alias("suffix"), "card_no", prev_char.alias("lead"))
    )


def _build_prefix_lookups(anchors: DataFrame) -> DataFrame:
    """Expand each ``anchor`` into its lookup prefixes, with any required preceding character."""
    anchor = F.col("anchor")
    offsets = F.explode(
        F.when(_is_skippable_suffix(anchor), F.lit([0, 1])).otherwise(F.lit([0]))
    )
    return anchors.withColumn("skipped", offsets).select(
        anchor,
        F.substr(anchor, F.col("skipped") + 1).alias("prefix"),
        F.when(F.col("skipped") == 1, F.ascii(anchor)).alias("needed_lead"),
    )


def _extract_anchors(query: Column) -> Column:
    """Extract literal substrings of up to ``SUFFIX_LENGTH`` that every match must contain.

    Longer literals are split into half-overlapping windows so that a short, selective substring
    falls entirely within one of them.
    """

    def split_into_windows(literal: Column) -> Column:
        last = F.greatest(F.length(literal) - SUFFIX_LENGTH + 1, F.lit(1))
        starts = F.array_append(
            F.sequence(F.lit(1), last, F.lit(SUFFIX_LENGTH // 2)), last
        )
        return F.transform(
            starts, lambda start: F.substring(literal, start, SUFFIX_LENGTH)
        )

    literals = F.array_remove(F.split(query, "[%_]"), "")
    anchors = F.array_distinct(F.flatten(F.transform(literals, split_into_windows)))
    return F.when(F.size(literals) > 0, anchors).otherwise(F.lit([PADDING]))


def _document_struct() -> Column:
    return F.struct(
        *DOCUMENT_COLUMNS, F.unix_micros("date_added_utc").alias("added_micros")
    ).alias("card")


def _to_stored_documents(contacts: DataFrame, version: int) -> DataFrame:
    version_col = F.lit(version).cast("long").alias("version")
    return contacts.select(_document_key(_document_id()), "card.*", version_col)


class ContactIndex(Summary):
    """Posting lists plus one document per contact that holds the search result columns."""

    def __init__(self, store: WarehouseStore):
        spark = store.spark
        path = f"{store.path}/summaries/contact_search"
        fields = "".join(f"{name} string, " for name in ("card_key", *DOCUMENT_COLUMNS))
        docs = LookupTable(
            spark, f"{path}/cards", fields + "added_micros bigint, version bigint"
        )
        super().__init__(store.table(model.CONTACTS), docs)
        postings_schema = "suffix string, card_no int, lead int"
        self.postings = PrefixTable(spark, f"{path}/postings", postings_schema)

    def search(self, texts: DataFrame, limit: int = 10) -> DataFrame:
        """Return each ``search_text``'s ``matches`` count and newest matches, ranked by ``row_no``.

        Matching follows ``find_contact``. A query with no matches yields one row with ``row_no`` 0.
        """
        queries = texts.withColumn("needle", F.lower(strip(F.col("search_text"))))
        matches = stage(
            self._matches(queries.select("needle").dropna().distinct(), MATCH_COLUMNS)
        ).rows
        order = [F.desc_nulls_last("date_added_utc"), "contact_id"]
        hit = F.struct("row_no", *MATCH_COLUMNS, "date_added_utc")
        top_hits = top_k_per_group(
            matches, "needle", order, validate_positive(limit, "limit"), "contact_id"
        )
        results = stage(
            top_hits.groupBy("needle")
            .agg(F.collect_list(hit).alias("hits"))
            .join(
                matches.groupBy("needle").agg(F.count("*").alias("matches")), "needle"
            )
        ).rows
        return (
            join_skewed(queries, results, "needle", texts.columns, "left")
            .select(*texts.columns, "matches", F.inline_outer("hits"))
            .fillna(0, ["matches", "row_no"])
        )

    def contacts_like(self, text: str) -> DataFrame:
        """Return the contact documents that match a single, already trimmed query."""
        queries = create_local_df(self.stored.spark, [(text,)], "needle string")
        return self._matches(queries.select(F.lower("needle").alias("needle"))).drop(
            "needle"
        )

    def _matches(
        self, queries: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> DataFrame:
        """Return each distinct lowercase ``needle`` with the ``columns`` of its matching contacts.

        Other columns are pruned because a batch of common names can match most contacts.
        """
        postings = (
            self.postings.values(self._shortest_lists(queries), CONTACTS_PER_SLICE)
            .filter(F.isnull("needed_lead") | (F.col("needed_lead") == F.col("lead")))
            .select("needle", "card_no")
        )
        candidates = stage(
            postings.distinct().select("needle", _document_key(F.col("card_no")))
        )
        docs = stage(self._current_cards(candidates.rows, columns))

        query = F.col("needle")
        pattern = F.concat(
            F.lit("%"), F.replace(query, F.lit("\\"), F.lit("\\\\")), F.lit("%")
        )

        def matches_query(value: Column) -> Column:
            # LIKE recompiles the pattern for every row, so only use it for wildcard queries.
            wildcard_match = F.when(
                query.rlike("[%_]"), F.like(F.lower(value), pattern)
            )
            return wildcard_match.otherwise(F.lower(value).contains(query))

        return (
            join_skewed(candidates.rows, docs, "card_key", ["needle"])
            .filter(F.exists(F.array(*SEARCH_COLUMNS), matches_query))
            .select(
                "needle",
                *columns,
                F.timestamp_micros("added_micros").alias("date_added_utc"),
            )
        )

    def _current_cards(
        self, wanted: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> DataFrame:
        """Return the latest document for each contact whose ``card_key`` is in ``wanted``."""
        docs = self.stored.find(wanted.select("card_key").distinct()).dropna(
            subset="contact_id"
        )
        docs = docs.select("card_key", *columns, "added_micros", "version")
        return last_per_key(docs, "contact_id", ["version"]).drop("version")

    def _shortest_lists(self, queries: DataFrame) -> DataFrame:
        """Return the posting row ranges for each query's most selective anchor.

        An anchor with no postings ranks as the most selective, so its query yields no ranges.
        """
        anchors = F.explode(_extract_anchors(F.col("needle"))).alias("anchor")
        query_anchors = stage(queries.select("needle", anchors)).rows
        lookups = _build_prefix_lookups(query_anchors.select("anchor").distinct())
        spans = stage(self.postings.locate(lookups).drop("prefix")).rows
        length = F.col("stop") - F.col("start")
        costs = stage(spans.groupBy("anchor").agg(F.sum(length).alias("cost")))
        best_anchors = (
            join_skewed(query_anchors, costs, "anchor", ["needle"], "left")
            .groupBy("needle")
            .agg(F.min(F.struct("cost", "anchor"))["anchor"].alias("anchor"))
        )
        return best_anchors.join(spans, "anchor").drop("anchor")

    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        contacts = source.read().select("contact_id", _document_struct())
        values = _values(F.col("card"))
        # Expect roughly one posting per two bytes, regardless of the writing system.
        size = F.octet_length(F.array_join(values, "")) + 2 * F.size(values)
        n_current, n_bytes = contacts.agg(F.count("*"), total(size)).first()
        self.postings.replace(
            _build_postings(contacts, n_current, values), n_bytes // 2, built=covers
        )
        docs = _to_stored_documents(contacts, covers)
        self.stored.replace(
            docs, covers=covers, built=covers, current=n_current, outdated=0
        )

    def _revise(
        self, changed: DataFrame, source: PartitionedTable, covers: int
    ) -> None:
        metadata = self.stored.current().notes
        # An interrupted rebuild leaves the postings out of sync with the documents.
        if self.postings.current().notes.get("built") != metadata["built"]:
            self._rebuild(source, covers)
            return

        incoming = stage(changed.select("contact_id", _document_struct()))
        stored_docs = self._current_cards(
            incoming.rows.select(_document_key(_document_id()))
        ).drop("card_key")
        existing = stored_docs.select("contact_id", F.struct("*").alias("held"))
        joined = incoming.rows.join(incoming.for_join(existing), "contact_id", "left")
        upserts = stage(joined.filter(~F.equal_null("card", "held")))
        (n_replaced,) = upserts.measure(F.count("held"))
        n_current = metadata["current"] + upserts.count - n_replaced
        n_stale = metadata["outdated"] + n_replaced
        if n_stale > MAX_STALE_RATIO * n_current:
            self._rebuild(source, covers)
            return

        # Commit the documents last, so retrying a failed run at worst duplicates some postings.
        if upserts.count:
            new_values = F.array_except(_values(F.col("card")), _values(F.col("held")))
            self.postings.append(
                _build_postings(upserts.rows, upserts.count, new_values)
            )
        docs = _to_stored_documents(upserts.rows, covers)
        self.stored.append(docs, covers=covers, current=n_current, outdated=n_stale)
