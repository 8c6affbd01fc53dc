"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under
``spark.checkpoint.dir``, so executor loss never recomputes a completed stage. All stages except
the last preserve their input columns, including any extra ones, and accept an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import bpe, decontamination, line_dedup, simhash, toxicity
from leadlake.llm.arrays import BATCH_BYTES
from leadlake.session import build_session, new_scratch_path, stage

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A document is a near-duplicate if line deduplication removes at least this fraction of its text.
NEAR_DUPLICATE_THRESHOLD = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5.

    The model is fitted on the labelled documents in ``sf_dir``, excluding the holdout set. Null or
    empty text has no neighbours and scores the same as examples with no informative terms. Text is
    never truncated, and duplicate rows are all kept or all dropped.
    """
    spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(corpus, labels.filter(~toxicity.is_held_out()))
    return docs.filter(toxicity.score_toxicity("text", model)["score"] < 0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks seen in an earlier document and recompute ``n_chars`` for changed rows.

    Documents left blank are dropped, as are those that lose at least ``NEAR_DUPLICATE_THRESHOLD``
    of their text, because later stages could not identify the remainder as a near-duplicate.
    Documents that were already null or blank are kept.

    Text is processed in full regardless of length, and duplicate rows count as one document.
    """
    spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    is_unchanged = F.col("n_lines_removed") == 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    chars_before = F.col("n_chars_before")
    is_near_duplicate = (
        chars_before - F.length("text") >= NEAR_DUPLICATE_THRESHOLD * chars_before
    )
    return (
        line_dedup.remove_repeated_chunks(docs)
        .filter(is_unchanged | (F.col("text").rlike(r"\S") & ~is_near_duplicate))
        .select(*(value.alias(name) for name, value in columns.items()))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Texts with no words, including null and empty ones, form a single cluster. Text is never
    truncated, and duplicate rows are reduced to one.
    """
    spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Text is never truncated, and duplicate rows get the same result.
    """
    spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Include the text hash in the join key to distinguish documents with duplicate or null ids.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    overlap = decontamination.measure_overlap(docs.select(join_key, "text"), benchmark)
    contaminated = stage(
        overlap.filter(F.col("contaminated")).select("doc_id").distinct()
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    contaminated_keys = contaminated.for_join(contaminated.rows)
    return keyed_docs.join(contaminated_keys, "doc_id", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null text produces no tokens. The vocabulary is loaded from the ``TOKENIZER_DIR`` directory.

    Text is never truncated, and duplicate rows are encoded separately.
    """
    spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    tokenizer = bpe.Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    )
    return bpe.encode_with_digests(docs, tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the retained documents' tokens."""
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply_stage in STAGES:
        apply_stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
