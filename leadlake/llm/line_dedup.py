"""Deduplicate sequences of lines across a corpus using content-defined chunking.

A polynomial rolling hash is computed over a document's line hashes, and a window of lines is a
boundary when its hash is divisible by ``spacing``. Boundaries depend only on content, so a passage
is split at the same points wherever it appears. A chunk spans from one boundary to the next,
including both windows, which reduces the duplicate text left at either end of a passage.

A passage rarely starts or ends on a boundary, and a short one, such as a footer, may contain none.
Each line therefore also has two fringe chunks: the shortest spans starting and ending at that line
that are large enough to be removed. Together they cover every longer span. They are compared only
where they cover a line that the regular chunks would miss.

Chunks are counted by hash. Those with duplicate hashes are then grouped by content, so a hash
collision cannot cause a removal, and all but the first occurrence are removed from their documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.binding import let
from leadlake.llm.arrays import BATCH_BYTES
from leadlake.operators.joins import join_skewed
from leadlake.session import stage

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1
# Chunks overlap, so a long document's chunk text is materialized in blocks of this many lines.
LINES_PER_BLOCK = 256


@dataclass(frozen=True)
class Chunker:
    """Split documents into content-defined chunks. The rolling hash ignores blank lines.

    A boundary spans ``window`` lines, and about one in ``spacing`` windows is a boundary. Chunks
    smaller than ``min_bytes``, such as two closing braces, repeat by chance and are kept. A
    duplicate span of at least that size with two or more non-blank lines is removed in full,
    wherever it appears. A single duplicate line is removed only if it has more than
    ``passage_words`` words; None disables single-line removal.
    """

    window: int = 2
    spacing: int = 2
    min_bytes: int = 40
    passage_words: int | None = 50
    hash_bits: int = 63

    def spans(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the first and last line numbers of each chunk between boundaries."""
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        hashes = [xxhash.xxh3_64_intdigest(lines[line_no]) for line_no in non_blank]
        outgoing_weight = pow(HASH_BASE, self.window, HASH_MODULUS)
        rolling_hash = start = 0
        for idx, incoming in enumerate(hashes):
            outgoing = hashes[idx - self.window] if idx >= self.window else 0
            rolling_hash = (
                rolling_hash * HASH_BASE + incoming - outgoing * outgoing_weight
            ) % HASH_MODULUS
            is_boundary = idx >= self.window - 1 and rolling_hash % self.spacing == 0
            if idx > start and (is_boundary or idx == len(hashes) - 1):
                yield non_blank[start], non_blank[idx]
                start = idx - self.window + 1

    def fringes(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the shortest removable spans that start or end at each line.

        A span is removable if it has at least ``min_bytes`` across two or more non-blank lines, or
        is a single line with more than ``passage_words`` words.
        """
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        offsets = [0, *accumulate(len(line) + 1 for line in lines)]
        starts = [offsets[line_no] for line_no in non_blank]
        ends = [offsets[line_no + 1] - 1 for line_no in non_blank]
        for idx, line_no in enumerate(non_blank):
            last = bisect_left(ends, starts[idx] + self.min_bytes, lo=idx + 1)
            if last < len(non_blank):
                yield line_no, non_blank[last]
            first = bisect_right(starts, ends[idx] - self.min_bytes, hi=idx) - 1
            if first >= 0:
                yield non_blank[first], line_no
            if (
                self.passage_words is not None
                and len(lines[line_no].split(None, self.passage_words))
                > self.passage_words
            ):
                yield line_no, line_no

    def chunks(self, text: bytes) -> Iterator[tuple[int, int, bool, int]]:
        """Yield ``(first line, last line, is_fringe, hash)`` for chunks of at least ``min_bytes``."""
        lines = text.split(b"\n")
        offsets = [0, *accumulate(len(line) + 1 for line in lines)]
        spans = dict.fromkeys(self.fringes(lines), True) | dict.fromkeys(
            self.spans(lines), False
        )
        for (first, last), is_fringe in sorted(spans.items()):
            content = text[offsets[first] : offsets[last + 1] - 1]
            if len(content) >= self.min_bytes:
                digest = xxhash.xxh3_64_intdigest(content) >> (64 - self.hash_bits)
                yield first, last, is_fringe, digest


def _find_candidate_duplicates(chunks: DataFrame) -> DataFrame:
    """Return all occurrences of duplicate hashes that would remove a line if the content matches."""
    location = F.struct("doc", "first", "last")
    duplicate_hashes = stage(
        chunks.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    duplicate_chunks = stage(
        join_skewed(chunks, duplicate_hashes, "hash", ["doc", "first"], "left_semi")
    ).rows
    first_occurrences = stage(
        duplicate_chunks.groupBy("hash").agg(F.min(location).alias("earliest"))
    )
    duplicate_lines = (
        join_skewed(duplicate_chunks, first_occurrences, "hash", ["doc", "first"])
        .filter(location != F.col("earliest"))
        .select(
            "doc",
            "hash",
            "is_fringe",
            F.explode(F.sequence("first", "last")).alias("line_no"),
        )
    )
    regular_lines = duplicate_lines.filter(~F.col("is_fringe"))
    fringe_only_lines = duplicate_lines.filter(F.col("is_fringe")).join(
        regular_lines, ["doc", "line_no"], "left_anti"
    )
    candidate_hashes = stage(
        regular_lines.unionByName(fringe_only_lines).select("hash").distinct()
    )
    return join_skewed(
        duplicate_chunks, candidate_hashes, "hash", ["doc", "first"], "left_semi"
    )


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove duplicate chunks, returning ``row, text, n_lines, n_lines_removed, n_chars_before``.

    ``row`` is a struct of the document's other columns, regardless of their names, and ``text`` is
    the deduplicated text. Lines are split on LF. Among identical chunks, within or across
    documents, the first occurrence in the document with the smallest ID is kept, so no line is lost
    from the corpus. Null IDs sort last. Rows with the same ID and text count as one document and
    get the same result. Null text stays null and has no lines; fully duplicated text becomes blank.

    Texts are chunked in full regardless of length. Empty input produces an empty DataFrame.
    """
    chunk_type = pa.struct(
        {
            "first": pa.int32(),
            "last": pa.int32(),
            "is_fringe": pa.bool_(),
            "hash": pa.int64(),
        }
    )

    @F.arrow_udf("array<struct<first: int, last: int, is_fringe: boolean, hash: long>>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).fill_null(b"")
        return pa.array(
            [list(chunker.chunks(text.as_py())) for text in raw], pa.list_(chunk_type)
        )

    doc_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")
    chunks = stage(docs.select(doc_key, F.inline(chunk_texts("text")))).rows
    candidates = _find_candidate_duplicates(chunks).select(
        "doc", F.struct("first", "last").alias("span")
    )
    blocks = (
        candidates.groupBy("doc", F.floor(F.col("span.first") / LINES_PER_BLOCK))
        .agg(
            F.min("span.first").alias("start"),
            F.max("span.last").alias("end"),
            F.collect_set("span").alias("spans"),
        )
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end", "spans")).alias("blocks"))
    )

    # The documents are joined twice. Wrapping each row in an array prevents Spark from pruning
    # different columns for each join, so both joins reuse one shuffle of the corpus.
    wrapped_docs = docs.select(doc_key, F.array(F.struct("*")).alias("box"))
    row = F.element_at("box", 1)
    lines = F.split(row["text"], "\n")

    def add_block_lines(lines, block):
        block_lines = F.transform(
            F.sequence(block["start"], block["end"]), lambda n: lines[n]
        )
        return block.withField("lines", block_lines)

    def add_span_content(span):
        indices = F.sequence(
            span["first"] - F.col("start"), span["last"] - F.col("start")
        )
        content = F.array_join(F.transform(indices, lambda n: F.col("lines")[n]), "\n")
        return F.struct(span.alias("span"), content.alias("content"))

    blocks_with_lines = let(
        lines,
        lambda lines: F.transform(
            "blocks", lambda block: add_block_lines(lines, block)
        ),
    )
    first_occurrences = (
        wrapped_docs.join(blocks, "doc")
        .select("doc", F.inline(blocks_with_lines))
        .select("doc", F.inline(F.transform("spans", add_span_content)))
        .groupBy("content")
        .agg(F.min(F.struct("doc", "span")).alias("place"))
        .select("place.doc", "place.span")
    )
    deletions = (
        candidates.join(first_occurrences, ["doc", "span"], "left_anti")
        .select(
            "doc", F.explode(F.sequence("span.first", "span.last")).alias("line_no")
        )
        .groupBy("doc")
        .agg(F.collect_set("line_no").alias("cut"))
    )

    def drop_duplicate_lines(lines):
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cut"
        )
        return F.array_join(F.transform(retained_indices, lambda idx: lines[idx]), "\n")

    is_unchanged = F.col("cut").isNull()
    return wrapped_docs.join(deletions, "doc", "left").select(
        row.dropFields("text").alias("row"),
        F.when(is_unchanged, row["text"])
        .otherwise(let(lines, drop_duplicate_lines))
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("cut"), F.lit(0)).cast("long").alias("n_lines_removed"),
        F.length(row["text"]).cast("long").alias("n_chars_before"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text with its original and removed line counts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs).select(
        "row.doc_id", "text", "n_lines", "n_lines_removed"
    )
