"""Find exact duplicate documents by progressively narrowing the candidates.

Documents are grouped by length, and those that share a length are grouped by a prefix hash. The
full text is case-folded and hashed only for the candidates that remain after both steps. Every step
uses built-in functions, and only lengths and hashes are shuffled, never the text itself.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.joins import join_skewed
from leadlake.session import stage

PREFIX_CHARS = 64
# Maximum size, in 64-bit words, of the candidate bitmap broadcast to the second scan.
BITMAP_WORDS = 1 << 20

# DuckDB equivalent of exact_copies.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.when(is_ascii, F.lower(text)).otherwise(translated), F.lit(""))


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_chars: int = PREFIX_CHARS,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns for each document.

    Texts are compared after :func:`fold_case`, so null and empty texts share a group. Exactly one
    row per group is marked as kept, even among identical rows: one with the largest ID, with nulls
    sorting lowest. Extra columns not listed in ``carry`` are ignored.

    Bitmap false positives only cause a few extra texts to be hashed, so neither the bitmap size nor
    the prefix length affects the result.

    Texts are compared in full regardless of length, and empty input gives empty output.
    """
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    prefix_hash = F.xxhash64(length, fold_case(F.substring("text", 1, prefix_chars)))
    fingerprints = stage(
        docs.select(length.alias("length"), prefix_hash.alias("prefix_hash"))
    ).rows

    has_duplicates = F.col("count") > 1
    shared_lengths = stage(
        fingerprints.groupBy("length").count().filter(has_duplicates).select("length")
    )
    numbered = fingerprints.withColumn("row_no", F.col("_metadata.row_index"))
    same_length = join_skewed(
        numbered, shared_lengths, "length", ["row_no"], "left_semi"
    )
    shared_prefixes = (
        same_length.groupBy("length", "prefix_hash").count().filter(has_duplicates)
    )

    word_idx = F.pmod(F.shiftright("prefix_hash", 6), F.lit(bitmap_words))
    bit_idx = F.pmod("prefix_hash", F.lit(64)).cast("int")
    bitmap = shared_prefixes.groupBy(word_idx.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)).alias(
            "bits"
        )
    )
    digest = F.when(
        F.getbit("bits", bit_idx) == 1, F.unhex(F.sha2(fold_case(F.col("text")), 256))
    )
    # Row IDs distinguish identical rows. Materialise them before use so that they stay stable.
    row_key = F.struct("doc_id", F.monotonically_increasing_id().alias("row_no"))
    rows = stage(
        docs.select(
            row_key.alias("doc"),
            F.struct("doc_id", *carry).alias("carried"),
            prefix_hash.alias("prefix_hash"),
            "text",
        )
        .join(F.broadcast(bitmap), word_idx == F.col("word"), "left")
        .select("doc", "carried", digest.alias("digest"))
    ).rows

    candidates = rows.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("doc").alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = rows.filter(F.col("digest").isNull()).withColumns(
        {"keeper": F.col("doc"), "group_size": F.lit(1).cast("long")}
    )
    passthrough_cols = rows.schema["carried"].dataType.names[1:]
    return (
        join_skewed(candidates, groups, "digest", ["doc"])
        .unionByName(singletons)
        .select(
            "doc.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("doc") == F.col("keeper")).alias("kept"),
            *(F.col("carried")[name].alias(name) for name in passthrough_cols),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical ID, duplicate group size and case-folded text hash."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text_sha256 = F.sha2(fold_case(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs, carry=[text_sha256])
