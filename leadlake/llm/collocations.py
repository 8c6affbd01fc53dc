"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Nearly all n-grams in a corpus are rare, so they are counted by hash without building their strings:

1. Texts are stored in single-language blocks. A task hashes every n-gram in a block using
   polynomial prefix hashes, and compares n-grams with equal fingerprints word by word. It emits
   one record per n-gram: the fingerprint, the count, and a pointer to one occurrence.
2. A shuffle sums the counts by fingerprint. Pointers for frequent fingerprints are routed back to
   their source blocks.
3. Only the referenced phrases are extracted, and their counts are re-aggregated by phrase text.
   This resolves fingerprint collisions, so all counts are exact.

Fingerprints are never broadcast, and even a hot phrase that makes up a third of the corpus produces
only one record per block.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm import parcels
from leadlake.llm.arrays import BATCH_BYTES, lengths_to_offsets, concat_ranges
from leadlake.operators.joins import join_skewed
from leadlake.params import validate_positive
from leadlake.session import StagedDataset, stage

UNDETERMINED_LANGUAGE = "und"
# Phrases never span these delimiters, which split a text into segments.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(PHRASE_DELIMITERS),
)
# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_POINTER_BITS = 32
_BUCKET_SCHEMA = "lot bigint, lang string, phrases array<binary>, counts array<bigint>"
# Number of partial top-k lists merged per task.
_FAN_IN = 16


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings for n-gram counting. They do not affect the results."""

    block_bytes: int = BATCH_BYTES
    words_per_bucket: int = 1_000_000
    # Fingerprint bits within a bucket, capped at 32. Fewer bits mean more collisions to resolve.
    fingerprint_bits: int = 24
    bits_per_hop: int = parcels.BITS_PER_HOP


class PrefixHasher:
    """Compute the Rabin-Karp hash of any slice of a sequence from two prefix sums, modulo 2**64."""

    def __init__(self, values: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), base, np.uint64))

        self.sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * compute_powers(_HASH_BASE))]
        )
        self.inverse_powers = compute_powers(pow(_HASH_BASE, -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]
        hashes = (hashes + np.uint64(seed)) * np.uint64(_HASH_BASE)
        return (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_BASE)


def _hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    offsets = lengths_to_offsets(pc.binary_length(strings))
    data = np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1])
    return PrefixHasher(data + np.uint64(1)).of(offsets[:-1], offsets[1:])


def _argsort_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Argsort fingerprints quickly, comparing only the low bits that fit beside a packed index."""
    index_bits = len(fingerprints).bit_length()
    return (
        np.sort(fingerprints << index_bits | np.arange(len(fingerprints)))
        & (1 << index_bits) - 1
    )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & (data != ord("\n"))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False))


def _words(text: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words in a block and the segment index of each word."""
    boundaries = _find_word_boundaries(text)
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    data = text.translate(None, b" \n")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segment_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    return pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ), segment_ends.searchsorted(starts)


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Normalize texts and pack them into per-language blocks without splitting segments."""
    buffers: dict[str, bytearray] = defaultdict(bytearray)

    def flush_block(lang: str) -> pa.RecordBatch:
        text = buffers[lang]
        end = text.find(b"\n", size) + 1 or len(text)
        block = bytes(text[:end])
        del text[:end]
        if not text:
            del buffers[lang]
        row = {"lang": lang, "n_words": len(_find_word_boundaries(block)) // 2}
        return pa.RecordBatch.from_pylist(
            [row | {"text": zstandard.compress(block, 1)}]
        )

    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            buffers[lang] += text.translate(_NORMALIZATION_TABLE) + b"\n"
            while len(buffers.get(lang, b"")) > size:
                yield flush_block(lang)
        while sum(map(len, buffers.values())) > 8 * size:
            yield flush_block(max(buffers, key=lambda lang: len(buffers[lang])))
    yield from map(flush_block, list(buffers))


def _count_block_ngrams(
    text: bytes, lang: str, max_words: int, n_fingerprints: int
) -> np.ndarray:
    """Return the fingerprint, pointer and count of each n-gram in a block."""
    words, segment_ids = _words(text)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    seed = xxhash.xxh64_intdigest(lang.encode())
    hasher = PrefixHasher(_hash_strings(encoded.dictionary)[word_ids])

    records = []
    for length in range(1, min(max_words, len(words)) + 1):
        starts = np.flatnonzero(
            segment_ids[: len(words) - length + 1] == segment_ids[length - 1 :]
        )
        fingerprints = (
            hasher.of(starts, starts + length, seed) % np.uint64(n_fingerprints)
        ).view(np.int64)
        order = _argsort_fingerprints(fingerprints)
        starts = starts[order]
        fingerprints = fingerprints[order]
        duplicates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1]) + 1
        for offset in range(length):
            is_same = (
                word_ids[starts[duplicates] + offset]
                == word_ids[starts[duplicates - 1] + offset]
            )
            duplicates = duplicates[is_same]
        run_starts = np.delete(np.arange(len(starts)), duplicates)
        pointers = starts[run_starts] * max_words + length - 1
        records.append(
            np.stack(
                [
                    fingerprints[run_starts],
                    pointers,
                    np.diff(run_starts, append=len(starts)),
                ]
            )
        )
    return np.hstack(records)


def _extract_phrase_buckets(
    block: pa.Table, found: pa.Table, max_words: int, n_buckets: int
) -> pa.Table:
    """Extract the phrases referenced by ``found`` from a block and bucket them by hash."""
    pointers, counts = (
        parcels.decode_records(found) if found.num_rows else np.zeros((2, 0), np.int64)
    )
    starts, last_word_offsets = np.divmod(pointers % 2**_POINTER_BITS, max_words)
    words, _ = _words(zstandard.decompress(block["text"][0].as_py()))
    phrase_words = words.take(concat_ranges(starts, last_word_offsets + 1))
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(last_word_offsets + 1), phrase_words
    )
    phrases = pc.binary_join(word_lists, b" ")

    bucket_ids = (_hash_strings(phrases) % np.uint64(n_buckets)).view(np.int64)
    order, (buckets, lengths) = np.argsort(bucket_ids), np.unique(
        bucket_ids, return_counts=True
    )
    bucketed_columns = {
        name: pa.ListArray.from_arrays(lengths_to_offsets(lengths), values.take(order))
        for name, values in [("phrases", phrases), ("counts", counts)]
    }
    return pa.table(
        {
            "lot": buckets,
            "lang": pa.repeat(block["lang"][0], len(buckets)),
            **bucketed_columns,
        }
    )


def _aggregate_phrase_counts(lot: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's counts by language and exact phrase, dropping totals below ``min_count``."""
    lang = lot["lang"].take(pc.list_parent_indices(lot["phrases"]))
    phrases = pc.list_flatten(lot["phrases"])
    counts = pc.list_flatten(lot["counts"])
    groups = pa.table({"lang": lang, "phrase": phrases, "count": counts}).group_by(
        ["lang", "phrase"], use_threads=False
    )
    sums = groups.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "occurrences"}
    )
    return sums.filter(pc.greater_equal(sums["occurrences"], min_count))


def _materialize_blocks(docs: DataFrame, size: int) -> tuple[DataFrame, int, int]:
    """Stage the corpus and return its blocks, an upper bound on block ids, and its word count."""
    lang = F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang")
    staged = stage(
        docs.filter(F.isnotnull("text"))
        .select(lang, F.col("text").cast("binary"))
        .mapInArrow(
            partial(_blocks, size=size), "lang string, n_words bigint, text binary"
        )
        .filter(F.col("n_words") > 0)
        .withColumn("task", F.spark_partition_id().cast("long"))
        .withColumn("place", F.monotonically_increasing_id() % 2**33)
    )
    stats = staged.measure(F.max("task") + 1, F.max("place") + 1, F.sum("n_words"))
    n_tasks, max_blocks_per_task, n_words = (value or 1 for value in stats)
    block_id = (F.col("task") * max_blocks_per_task + F.col("place")).alias("block")
    return (
        staged.rows.select(block_id, "lang", "n_words", "text"),
        n_tasks * max_blocks_per_task,
        n_words,
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Find the words and phrases that occur at least ``min_count`` times within a language.

    Returns ``lang, phrase, occurrences`` and ``n``, the language's total word count. A-Z is
    lowercased, words are split on spaces and tabs, and phrases never span ``PHRASE_DELIMITERS``.
    Overlapping occurrences are all counted.

    A null ``lang`` defaults to ``und``. Null and empty texts contribute no words, and texts are
    never truncated. Rows are not deduplicated, empty input produces empty output, and columns other
    than ``text`` and ``lang`` are ignored.
    """
    spark, max_words = docs.sparkSession, validate_positive(max_words, "max_words")
    blocks, n_blocks, n_words = _materialize_blocks(docs, sizes.block_bytes)
    # Use several buckets per task to balance the load.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_words / sizes.words_per_bucket), 4 * n_tasks)
    bits = min(sizes.fingerprint_bits, 32)
    bucket_route = parcels.ShuffleRoute(n_buckets << bits, bits, sizes.bits_per_hop)
    block_route = parcels.ShuffleRoute(
        n_blocks << _POINTER_BITS, _POINTER_BITS, sizes.bits_per_hop
    )

    def fingerprint_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            text = zstandard.decompress(block["text"])
            records = _count_block_ngrams(
                text, block["lang"], max_words, bucket_route.n_keys
            )
            records[1] += block["block"] << _POINTER_BITS
            yield bucket_route.send(records)

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        records = parcels.decode_records(bucket)
        order = _argsort_fingerprints(records[0])
        run_starts = np.flatnonzero(np.diff(records[0, order], prepend=-1))
        is_frequent = np.add.reduceat(records[2, order], run_starts) >= min_count
        frequent_indices = order[
            np.repeat(is_frequent, np.diff(run_starts, append=len(order)))
        ]
        return pa.table(block_route.send(records[1:, frequent_indices]))

    def extract_phrases(block: pa.Table, found: pa.Table) -> pa.Table:
        return _extract_phrase_buckets(block, found, max_words, n_buckets)

    def aggregate_counts(lot: pa.Table) -> pa.Table:
        return _aggregate_phrase_counts(lot, min_count)

    partial_counts = blocks.mapInArrow(fingerprint_ngrams, parcels.SCHEMA)
    candidates = (
        bucket_route.deliver(partial_counts)
        .groupBy("address")
        .applyInArrow(filter_frequent, parcels.SCHEMA)
    )
    counts = stage(
        blocks.groupBy("block")
        .cogroup(block_route.deliver(candidates).groupBy("address"))
        .applyInArrow(extract_phrases, _BUCKET_SCHEMA)
        .groupBy("lot")
        .applyInArrow(
            aggregate_counts, "lang string, phrase binary, occurrences bigint"
        )
        .withColumn("phrase", F.col("phrase").cast("string"))
    )
    totals = stage(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")))
    return join_skewed(counts.rows, totals, "lang", ["phrase"])


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
    top: int = 2_000,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return the ``top`` collocations per language as ``lang, rank, phrase, a, l, r, n, score``.

    Candidates are the multi-word results of :func:`frequent_phrases`, which documents edge cases.
    A candidate with count ``a`` is split at each word boundary into left and right parts with
    counts ``l`` and ``r``. Its score is the minimum ``floor(1000 * a * n / (l * r))``, in exact
    arithmetic, with ties going to the first split. A candidate is dropped if it is contained in a
    longer one with at least ``covered_percent`` percent of its count. Ranking ties are broken by
    ``a`` descending, then by the phrase's bytes.
    """
    counts = stage(frequent_phrases(docs, min_count, max_words, sizes))
    candidates = counts.rows.filter(F.col("phrase").contains(" ")).select(
        "lang",
        "phrase",
        F.split("phrase", " ").alias("words"),
        F.col("occurrences").alias("a"),
        "n",
    )
    subphrases = candidates.select(
        "lang", F.explode(_subphrases()).alias("phrase"), "a"
    )
    max_coverage = subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    is_covered = 100 * _to_decimal("covered") >= covered_percent * _to_decimal("a")
    scored = (
        _find_min_score_splits(candidates, counts)
        .join(max_coverage, ["lang", "phrase"], "left")
        .filter(F.isnull("covered") | ~is_covered)
    )
    return _top_k_per_language(stage(scored), top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(18, 0)")


def _slice_phrase(start: Column | int, end: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, end - start), " ")


def _subphrases() -> Column:
    """Return all proper subphrases of ``words`` with at least two words."""
    size = F.size("words")

    def build_subphrases_from(start: Column) -> Column:
        ends = F.filter(F.sequence(start + 2, size), lambda end: end - start < size)
        return F.transform(ends, lambda end: _slice_phrase(start, end))

    return F.flatten(F.transform(F.sequence(F.lit(0), size - 2), build_subphrases_from))


def _find_min_score_splits(candidates: DataFrame, counts: StagedDataset) -> DataFrame:
    """Return each candidate with the ``l``, ``r`` and ``score`` of its lowest-scoring split."""
    split_pos, size = F.col("cut"), F.size("words")
    split_parts = F.array(_slice_phrase(0, split_pos), _slice_phrase(split_pos, size))
    parts = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
        .select(
            "lang",
            "phrase",
            "a",
            "n",
            "cut",
            F.posexplode(split_parts).alias("side", "half"),
        )
        .withColumn("part", F.array("lang", "half"))
    )
    # A part is at least as frequent as its phrase, so the join always matches. "the" is a hot key.
    part_counts = counts.select(F.array("lang", "phrase").alias("part"), "occurrences")
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("occurrences"))) for side in (0, 1)
    )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * 1000,
        _to_decimal("l") * _to_decimal("r"),
    )
    return (
        join_skewed(parts, part_counts, "part", ["phrase"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "n", "cut")
        .agg(left_count.alias("l"), right_count.alias("r"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _top_k_per_language(scored: StagedDataset, top: int) -> DataFrame:
    """Select the top k by tree reduction over hash buckets, so no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    df = scored.rows
    n_buckets = math.ceil(scored.count / validate_positive(top, "top"))
    while True:
        n_buckets = max(1, math.ceil(n_buckets / _FAN_IN))
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), n_buckets)
        ).orderBy(*order)
        df = df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
        if n_buckets == 1:
            return df


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY ALL HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words,
           unnest(range(1, len(string_split(phrase, ' ')))) AS k
    FROM counts AS shorter
    WHERE NOT EXISTS (
        FROM counts AS longer
        WHERE longer.lang = shorter.lang AND longer.f >= shorter.f
          AND longer.phrase <> shorter.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n::BIGINT AS n,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts AS tail
      ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
