"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated before the search. Their bits are split into ``max_distance + 1``
bands, so any two fingerprints within that distance match on at least one band and share a bucket.
Oversized buckets are split recursively on the bits that vary within them. Inside a bucket, a
bit-sliced comparison checks each fingerprint against 64 others at a time.
The search misses no matches and does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.arrays import BATCH_BYTES, slice_by_size, concat_ranges
from leadlake.operators.components import connected_components
from leadlake.operators.joins import join_skewed
from leadlake.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1024
HASH_SEED = 42
LANES = 64
# Single-bit masks for each fingerprint bit, as signed 64-bit integers.
BIT_MASKS = [1 << bit for bit in range(63)] + [-1 << 63]
# Number of shingle hashes or fingerprints a task unpacks into bits at a time.
STEP = 1 << 14


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[start : start + STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_similar_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints in the same bucket within Hamming distance ``radius``."""
    # Bit-sliced layout: planes[bit, block] holds that bit for each of the block's 64 fingerprints.
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).view("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )

    # Each fingerprint probes the blocks that hold the rest of its bucket.
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    probe = np.flatnonzero(np.arange(len(fingerprints)) + 1 < bucket_end)
    first_block = (probe + 1) // LANES
    n_blocks = (bucket_end[probe] - 1) // LANES - first_block + 1
    probe, block = np.repeat(probe, n_blocks), concat_ranges(first_block, n_blocks)
    lanes_before = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
    lanes_after = np.maximum((block + 1) * LANES - bucket_end[probe], 0).astype(
        np.uint64
    )
    all_lanes = ~np.uint64(0)
    active_lanes = (all_lanes << lanes_before) & (all_lanes >> lanes_after)

    # 64 bit-sliced counters, one word per binary digit, initialized to overflow past the radius.
    digits = range(max(radius.bit_length(), 1))
    counters = [
        np.full_like(active_lanes, 0 if radius >> i & 1 else all_lanes) for i in digits
    ]
    probe_value = padded[probe]
    for bit in range(0, 64, 2):
        low_diff = planes[bit, block] ^ -(probe_value >> np.uint64(bit) & np.uint64(1))
        high_diff = planes[bit + 1, block] ^ -(
            probe_value >> np.uint64(bit + 1) & np.uint64(1)
        )
        # Carry-save adder: add two difference planes and propagate one carry plane.
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in digits[1:]:
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes &= ~carry
        if bit % 8 == 6:
            candidates = np.flatnonzero(active_lanes)
            probe, block, probe_value, active_lanes, *counters = (
                array[candidates]
                for array in (probe, block, probe_value, active_lanes, *counters)
            )

    lanes = np.unpackbits(active_lanes.astype("<u8").view(np.uint8), bitorder="little")
    match_idx, lane = np.nonzero(lanes.reshape(-1, LANES))
    return probe[match_idx], block[match_idx] * LANES + lane


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in the connected component of each of ``size`` nodes."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        a, b = root[left[unmerged]], root[right[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _refine_masks(varying_bits: Column, n_bands: int) -> Column:
    """Split ``varying_bits`` into bands and return masks of each band plus all constant bits."""
    bit_masks = F.filter(
        F.lit(BIT_MASKS), lambda bit: varying_bits.bitwiseAND(bit) != 0
    )

    def build_band_mask(band: Column) -> Column:
        bits = F.filter(bit_masks, lambda _, i: i % n_bands == band)
        return F.aggregate(
            bits, F.bitwise_not(varying_bits), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_bands))), build_band_mask)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges ``a, b`` spanning each connected component of similar, distinct fingerprints.

    Pairwise comparison is limited to buckets of at most ``bucket_size`` fingerprints, and each
    bucket yields fewer edges than it has members. ``bucket_size`` only affects how the work is
    distributed, not the resulting components.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError("max_distance must lie between 0 and log2(bucket_size)")
    n_bands = max_distance + 1
    bucket = F.struct(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    band_masks = F.lit([sum(BIT_MASKS[i::n_bands]) for i in range(n_bands)]).cast(
        "array<long>"
    )
    masked = fingerprints.select("fingerprint", F.explode(band_masks).alias("mask"))
    members = masked.select("fingerprint", bucket.alias("bucket"))
    finalized = []
    # An oversized bucket has at least one varying bit per band, so every split shrinks it.
    while True:
        oversized = stage(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(F.col("size") > bucket_size)
            .select("bucket", _refine_masks(F.col("varying"), n_bands).alias("masks"))
        )
        if not oversized.count:
            break
        finalized.append(
            join_skewed(members, oversized, "bucket", ["fingerprint"], "left_anti")
        )
        members = stage(
            join_skewed(members, oversized, "bucket", ["fingerprint"])
            .select("fingerprint", F.explode("masks").alias("mask"))
            .select("fingerprint", bucket.alias("bucket"))
            .distinct()
        ).rows

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["members"].value_lengths().to_numpy()
            for batch_slice in slice_by_size(lengths, STEP):
                values = batch["members"][batch_slice].flatten().to_numpy()
                root = _find_component_roots(
                    len(values),
                    *find_similar_pairs(values, lengths[batch_slice], max_distance),
                )
                non_roots = np.flatnonzero(root != np.arange(len(values)))
                yield pa.record_batch(
                    {"a": values[non_roots], "b": values[root[non_roots]]}
                )

    return (
        reduce(DataFrame.unionByName, finalized, members)
        .groupBy("bucket")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_bucket_edges, "a long, b long")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, kept`` for each document.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    forms a single shingle. A null text or one with no words gets fingerprint 0, which is matched
    like any other. ``component_id`` is the smallest id in the document's cluster, and ``kept``
    flags that canonical document. Null ids sort last, and ``text_hash`` breaks ties between rows
    with the same id. Duplicate rows get identical results. Other columns are ignored.

    Texts are never truncated. Empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).fill_null(b"")
        return pa.array(
            (compute_simhash(text.as_py(), shingle_words) for text in raw), pa.int64()
        )

    doc_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    hashed = stage(
        docs.select(doc_key.alias("doc"), simhash_udf("text").alias("fingerprint"))
    )
    distinct = stage(
        hashed.rows.groupBy("fingerprint").agg(F.min("doc").alias("first_doc"))
    )

    labels = connected_components(
        build_similarity_edges(distinct.rows, max_distance, bucket_size)
    )
    labelled = stage(
        distinct.rows.join(
            labels.for_join(labels.rows), F.col("fingerprint") == F.col("node"), "left"
        ).drop("node")
    ).rows
    connected = labelled.filter(F.col("component").isNotNull())
    canonical_docs = stage(
        connected.groupBy("component").agg(F.min("first_doc").alias("leader"))
    )
    matched = join_skewed(connected, canonical_docs, "component", ["fingerprint"])
    isolated = labelled.filter(F.col("component").isNull()).withColumnRenamed(
        "first_doc", "leader"
    )
    clusters = matched.select("fingerprint", "leader").unionByName(
        isolated.select("fingerprint", "leader")
    )

    return join_skewed(hashed.rows, clusters, "fingerprint", ["doc"]).select(
        "doc.doc_id",
        "doc.text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the canonical document of each :func:`find_near_duplicates` cluster, with all columns.

    Rows with the same id and text are deduplicated. The anti join shuffles no text as long as few
    documents are dropped.
    """
    duplicates = stage(
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"), "kept")
        .agg((F.count("*") > 1).alias("repeated"))
        .filter(~F.col("kept") | F.col("repeated"))
    )
    (has_duplicate_keys,) = duplicates.measure(F.bool_or("repeated"))
    # Structs make the join key null-safe and avoid collisions with the caller's column names.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    if has_duplicate_keys:
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    keys_to_drop = duplicates.for_join(duplicates.rows.filter(~F.col("kept")))
    return keyed_docs.join(keys_to_drop, "key", "left_anti").select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint (3-word shingles) and cluster (Hamming distance <= 2)."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    clusters = find_near_duplicates(docs)
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )
