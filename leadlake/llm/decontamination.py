"""Detect benchmark passages in training documents using a positional inverted index.

The index is partitioned by document, as in a search engine. Each row is a segment: a few megabytes
of whole documents with a posting list per term. Posting lists do not grow with the corpus, even for
frequent terms, and postings are never shuffled during indexing or search.

Search runs locally on each segment and reads only the posting lists of benchmark terms. Candidate
matches come from a phrase's rarest term, shifted by its offset in the phrase, and are then filtered
against the remaining terms, rarest first. A stored index can be reused for any benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlake.llm.arrays import (
    BATCH_BYTES,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    text_batches,
)
from leadlake.session import new_scratch_path, stage, temporary_stages

WINDOW_WORDS = 13
# A document is contaminated when at least 1 in N of its words is covered by a match.
CONTAMINATED_ONE_IN = 20
# Approximate amount of benchmark text sent to the executors at a time.
SHARD_BYTES = 2 << 20
# Number of candidate positions a task checks at a time.
MAX_CANDIDATES = 1 << 20
# Number of segments a task holds in memory when writing or reading the index.
SEGMENTS_PER_GROUP = 4
NO_TERM = -1

# DuckDB equivalent of benchmark_overlap.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), fixed AS MATERIALIZED (
    FROM texts
), places AS MATERIALIZED (
    SELECT row_no, is_item, id, n, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM fixed)
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + len(item.ahead))) AS place
    FROM places doc JOIN places item
      ON doc.ahead[1] = item.ahead[1] AND doc.ahead[:len(item.ahead)] = item.ahead
    WHERE NOT doc.is_item AND item.is_item AND len(item.ahead) = least(item.n, 13)
), counted AS (
    SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words,
           count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM fixed LEFT JOIN hits USING (row_no)
    WHERE NOT is_item
    GROUP BY row_no
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""


def build_index(docs: DataFrame, segment_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build one index row per ``segment``: ``doc_ids, doc_offsets, terms, list_sizes, positions``.

    Positions and offsets are word indices within the segment. The last three columns are packed
    binary; decode them with :func:`posting_lists`. Each row of ``docs`` is a separate document, even
    if its ID is null or duplicated, and null text has no words. Segment IDs depend on the input
    partitioning, so write the index before searching it, with ``SEGMENTS_PER_GROUP`` rows per row
    group.
    """

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in text_batches(batch["text"], segment_bytes):
                segment = batch[chunk]
                words, doc_offsets = split_words(segment["text"])
                encoded = words.cast(pa.binary()).dictionary_encode()
                term_ids = encoded.indices.to_numpy().astype(np.int64)
                postings = np.sort(term_ids << 32 | np.arange(len(words)))
                terms = pa.ListArray.from_arrays(
                    [0, len(encoded.dictionary)], encoded.dictionary
                )
                yield pa.record_batch(
                    {
                        "segment": segment["row_no"][:1],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(segment)], segment["doc_id"]
                        ),
                        "doc_offsets": [doc_offsets.astype(np.int64)],
                        "terms": pc.binary_join(terms, b" "),
                        "list_sizes": [np.bincount(term_ids).astype("<i4").tobytes()],
                        "positions": [(postings & 0xFFFFFFFF).astype("<i4").tobytes()],
                    }
                )

    rows = docs.select(F.monotonically_increasing_id(), "doc_id", "text")
    id_type = rows.schema[1].dataType.simpleString()
    return rows.toDF("row_no", "doc_id", "text").mapInArrow(
        index_segments,
        f"segment long, doc_ids array<{id_type}>, doc_offsets array<long>,"
        " terms binary, list_sizes binary, positions binary",
    )


def posting_lists(segment: pa.StructScalar) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Decode one index row into its terms and each term's ascending positions."""
    sizes, positions = (
        np.frombuffer(segment[name].as_buffer(), "<i4")
        for name in ("list_sizes", "positions")
    )
    terms = pc.split_pattern(segment["terms"], " ").values[: len(sizes)]
    return terms, pa.ListArray.from_arrays(lengths_to_offsets(sizes), positions)


def match_phrases(
    postings: np.ndarray, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches in one segment as phrase indices, first and last positions.

    ``postings`` must be sorted, with the term ID in the high 32 bits of each value and the position
    in the low 32 bits. ``phrases`` has one row of term IDs per phrase, padded with ``NO_TERM``.
    """
    list_starts = np.searchsorted(postings, np.arange(phrases.max(initial=0) + 2) << 32)
    list_sizes = np.append(np.diff(list_starts), len(postings) + 1)
    matchable_indices = np.flatnonzero((list_sizes > 0)[phrases].all(axis=1))
    phrases = phrases[matchable_indices].astype(np.int64)
    by_rarity = np.argsort(list_sizes[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
    postings = np.append(postings, 1 << 62)

    def find_next_position(terms: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_pos``, or an out-of-range value."""
        return postings[np.searchsorted(postings, (terms << 32) + min_pos)] - (
            terms << 32
        )

    for chunk in slice_by_size(list_sizes[rarest_terms] * (slop + 1), MAX_CANDIDATES):
        sizes = list_sizes[rarest_terms[chunk]]
        phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes)
        anchor = (
            postings[concat_ranges(list_starts[rarest_terms[chunk]], sizes)]
            & 0xFFFFFFFF
        )
        starts = (anchor - by_rarity[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx = candidates >> 32
        first = candidates & 0xFFFFFFFF

        for rank in range(phrases.shape[1]):
            offset = by_rarity[phrase_idx, rank]
            terms = phrases[phrase_idx, offset]
            max_pos = first + offset + np.where(offset > 0, slop, 0)
            is_match = (terms == NO_TERM) | (
                find_next_position(terms, first + offset) <= max_pos
            )
            phrase_idx = phrase_idx[is_match]
            first = first[is_match]

        # Every term is near its expected position, but with slop the order still needs checking.
        last = first
        for terms in phrases[phrase_idx, 1:].T:
            next_pos = find_next_position(terms, np.minimum(last + 1, 1 << 31))
            last = np.where(terms == NO_TERM, last, next_pos)
        is_match = last - first < (phrases[phrase_idx] != NO_TERM).sum(axis=1) + slop
        yield matchable_indices[phrase_idx[is_match]], first[is_match], last[is_match]


def _search_shard(
    index: DataFrame, items: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Search the index for one benchmark shard, which must fit in memory on every executor."""
    table = items.toArrow()
    item_ids = table["item_id"].combine_chunks()
    words, offsets = split_words(table["text"].combine_chunks())
    terms = words.dictionary_encode()
    n_words = np.diff(offsets)
    n_windows = np.where(n_words > 0, np.maximum(n_words - window_words + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(n_words), dtype=np.int32), n_windows)
    word_indices = concat_ranges(offsets[:-1], n_windows)[:, None] + np.arange(
        window_words
    )
    in_item = word_indices < offsets[item_indices + 1, None]
    windows = np.where(
        in_item, terms.indices.to_numpy()[np.where(in_item, word_indices, 0)], NO_TERM
    )
    windows = np.unique(np.column_stack([item_indices, windows]), axis=0)
    item_indices, phrases = windows[:, 0], windows[:, 1:]

    match_schema = StructType.fromDDL(
        "segment long, doc_no int,"
        f" doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()},"
        f" item_id {items.schema['item_id'].dataType.simpleString()},"
        " first_word long, last_word long, exact boolean"
    )
    arrow_schema = to_arrow_schema(match_schema)
    query_terms = terms.dictionary.cast(pa.binary())

    def search_segment(segment: pa.StructScalar) -> pa.RecordBatch:
        doc_ids = segment["doc_ids"].values
        doc_offsets = segment["doc_offsets"].values.to_numpy()
        segment_terms, term_positions = posting_lists(segment)
        query_term_ids = pc.index_in(segment_terms, query_terms).cast(pa.int64())
        list_indices = pc.sort_indices(query_term_ids)[
            : len(term_positions) - query_term_ids.null_count
        ]
        positions = term_positions.take(list_indices)
        term_ids = (
            query_term_ids.take(list_indices)
            .to_numpy()
            .repeat(positions.value_lengths().to_numpy())
        )
        postings = term_ids << 32 | positions.flatten().to_numpy()
        phrase_idx, first, last = map(
            np.concatenate, zip(*match_phrases(postings, phrases, slop))
        )
        doc_idx = np.searchsorted(doc_offsets, first, "right") - 1
        matches = {
            "segment": pa.repeat(segment["segment"], len(doc_idx)),
            "doc_no": doc_idx,
            "doc_id": doc_ids.take(doc_idx),
            "item_id": item_ids.take(item_indices[phrase_idx]),
            "first_word": first - doc_offsets[doc_idx],
            "last_word": last - doc_offsets[doc_idx],
            "exact": last - first < (phrases[phrase_idx] != NO_TERM).sum(axis=1),
        }
        return (
            pa.record_batch(matches)
            .filter(last < doc_offsets[doc_idx + 1])
            .cast(arrow_schema)
        )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(search_segment, batch.to_struct_array())

    return index.mapInArrow(search_segments, match_schema)


def search(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find all matches of ``benchmark`` (``item_id``, ``text``) windows in a stored index.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where a document contains those words in order, with at most ``slop`` extra words in
    between. Returns ``segment, doc_no, doc_id, item_id, first_word, last_word, exact``, with
    zero-based word positions. Items without words have no windows, and items are deduplicated.

    A benchmark larger than ``shard_bytes`` is searched in shards, with the same result. Each shard
    needs one index scan but no shuffle, and only one shard is held in memory at a time.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1, and slop at least 0")
    items = stage(
        benchmark.select("item_id", "text").toDF("item_id", "text").distinct()
    )
    (n_bytes,) = items.measure(F.sum(F.octet_length("text")))
    n_shards = max(math.ceil(((n_bytes or 0) + items.count) / shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *earlier_shards, last_shard = (
        items.rows.where(shard_id == i) for i in range(n_shards)
    )
    # A query plan references its shard's windows, so materialise all but the last to free them.
    shard_matches = [
        stage(_search_shard(index, shard, window_words, slop)).rows
        for shard in earlier_shards
    ]
    return reduce(
        DataFrame.unionByName,
        shard_matches,
        _search_shard(index, last_shard, window_words, slop),
    )


def measure_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    one_in: int = CONTAMINATED_ONE_IN,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any match. A document is contaminated if it has a match
    and at least ``1 / one_in`` of its words are covered. ``item_ids`` is the sorted list of matched
    items; those with a null ID count toward ``n_hit`` but are not listed. Extra columns are ignored.
    A temporary index is built for this search and deleted afterwards.

    Null and empty texts have no words, and long texts are indexed in full. Empty ``docs`` gives no
    rows, and an empty benchmark gives no matches.
    """
    spark = docs.sparkSession
    result_path = new_scratch_path(spark, "overlap")
    with temporary_stages(spark):
        index = stage(build_index(docs), SEGMENTS_PER_GROUP).rows
        preceding_window = (
            Window.partitionBy("segment", "doc_no")
            .orderBy("first_word", "last_word")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        counted_until = F.greatest(
            F.max("last_word").over(preceding_window), F.col("first_word") - 1
        )
        hits = (
            search(index, benchmark, window_words, slop)
            .withColumn(
                "new_words", F.greatest(F.col("last_word") - counted_until, F.lit(0))
            )
            .groupBy("segment", "doc_no")
            .agg(
                F.sum("new_words").alias("n_hit"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )

        def build_doc_entry(doc_id, doc_idx):
            n_words = F.col("doc_offsets")[doc_idx + 1] - F.col("doc_offsets")[doc_idx]
            return F.struct(doc_idx, doc_id, n_words)

        entries = F.inline(F.transform("doc_ids", build_doc_entry)).alias(
            "doc_no", "doc_id", "n_words"
        )
        doc_lengths = index.select("segment", entries)
        n_hit = F.coalesce("n_hit", F.lit(0))
        doc_lengths.join(hits, ["segment", "doc_no"], "left").select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
        ).write.parquet(result_path)
    return spark.read.parquet(result_path)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag contaminated documents."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
