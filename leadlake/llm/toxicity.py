"""Toxicity scoring by k-nearest-neighbour search over labelled examples.

Similarity is the exact cosine of TF-IDF vectors. The vectors upweight terms associated with the
toxic label: abusive words are only a percent or two of a text, so with uniform weights the nearest
neighbours would merely share its topic. By default other words have zero weight: see :func:`fit`.
Examples are stored in a block-max inverted index, which records each term's maximum weight per
block of examples, so a search skips blocks that cannot improve the top k. The neighbours' votes
are weighted by similarity and calibrated to a probability with Platt scaling. The neighbours are
also returned as evidence for the score.

The examples are a sample of bounded size. Document frequencies and scores cover the whole corpus,
in two scans that do not shuffle it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.arrays import BATCH_BYTES, concat_ranges, split_words, text_batches
from leadlake.session import stage, temporary_stages

MAX_EXAMPLES = 20_000
NUM_NEIGHBOURS = 15
BLOCK_SIZE = 64
# A term is selected as toxic if its G statistic reaches MIN_ASSOCIATION (p < 0.0001) and its rate
# in toxic examples is at least MIN_LIFT times its rate in clean ones.
MIN_ASSOCIATION = 15.1
MIN_LIFT = 4.0
# Votes are weighted by squared cosine similarity. The base rate acts as a prior with this weight.
BASE_RATE_WEIGHT = 0.25
ASSUMED_BASE_RATE = 0.1
# Number of smallest three-word shingle hashes kept per example for near-duplicate detection.
SKETCH_SIZE = 8
NUM_FOLDS = 5

Vector = tuple[np.ndarray, np.ndarray]


def count_terms(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts of ``terms`` per text in CSR form: row offsets, term ids and counts."""
    words, offsets = split_words(texts)
    term_ids = pc.index_in(words, terms).fill_null(-1).to_numpy()
    positions = np.flatnonzero(term_ids >= 0)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    keys, counts = np.unique(text_ids << 32 | term_ids[positions], return_counts=True)
    return (
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
        keys & 0xFFFFFFFF,
        counts,
    )


def compute_tfidf_vectors(
    texts: pa.Array, terms: pa.Array, idf: np.ndarray
) -> Iterator[Vector]:
    """Yield each text's term ids and their L2-normalised ``(1 + ln count) * idf`` weights."""
    for chunk in text_batches(texts):
        offsets, term_ids, counts = count_terms(texts[chunk], terms)
        weights = (1 + np.log(counts)) * idf[term_ids]
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        yield from ((term_ids[a:b], weights[a:b]) for a, b in pairwise(offsets))


class BlockMaxIndex:
    """Inverted index with posting lists split into per-block runs, each with its maximum weight."""

    def __init__(
        self, terms: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort((examples, terms))
        self.examples = examples[order]
        self.weights = weights[order]
        keys = terms[order].astype(np.int64) << 32 | self.examples // BLOCK_SIZE
        runs, self.run_start, self.run_size = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.run_block = runs & 0xFFFFFFFF
        self.run_max = np.maximum.reduceat(self.weights, self.run_start)
        self.first_run = np.searchsorted(runs >> 32, np.arange(n_terms + 1))

    def nearest(self, vector: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples with positive cosine similarity, and their similarities.

        Ties are broken by the lowest example index.
        """
        terms, weights = vector
        top_k = np.empty(0, np.int64)
        cosines = np.empty(0)
        if not len(terms):
            return top_k, cosines
        n_runs = self.first_run[terms + 1] - self.first_run[terms]
        runs = concat_ranges(self.first_run[terms], n_runs)
        run_weight = np.repeat(weights, n_runs)
        bounds = np.bincount(self.run_block[runs], run_weight * self.run_max[runs])
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        batch_size = k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            slot_by_block = np.full(len(bounds), -1)
            slot_by_block[batch] = np.arange(len(batch))
            slots = slot_by_block[self.run_block[runs]]
            sizes = np.where(slots >= 0, self.run_size[runs], 0)
            postings = concat_ranges(self.run_start[runs], sizes)
            bins = (
                np.repeat(slots, sizes) * BLOCK_SIZE
                + self.examples[postings] % BLOCK_SIZE
            )
            scores = np.bincount(
                bins, np.repeat(run_weight, sizes) * self.weights[postings]
            )
            hits = np.flatnonzero(scores)

            top_k = np.append(
                top_k, batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
            )
            cosines = np.append(cosines, scores[hits])
            order = np.lexsort((top_k, -cosines))[:k]
            top_k, cosines = top_k[order], cosines[order]
            if len(top_k) == k:
                may_tie = (bounds[pending] == cosines[-1]) & (
                    pending * BLOCK_SIZE < top_k[-1]
                )
                pending = pending[(bounds[pending] > cosines[-1]) | may_tie]
        return top_k, cosines


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model. Its size is bounded by the indexed examples, not by the corpus."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    base_rate: float
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Return the log-odds of toxicity from the neighbours' similarity-weighted votes."""
        weights, toxic = cosines**2, self.labels[examples]
        toxic_weight = weights @ toxic + BASE_RATE_WEIGHT * self.base_rate
        clean_weight = weights @ (1 - toxic) + BASE_RATE_WEIGHT * (1 - self.base_rate)
        return float(np.log(toxic_weight / clean_weight))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by hash and deduplicate them by text."""
    sampled = stage(
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled.rows), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.round(F.avg("toxic")).cast("int").alias("toxic"),
        )
        .withColumn("example", F.xxhash64("text"))
    )


def _select_toxic_terms(
    examples: DataFrame, min_association: float, min_lift: float
) -> pa.Array:
    """Select the terms over-represented in toxic examples, by G-test and lift.

    Near-duplicates of an earlier example are excluded. Otherwise a toxic text with many
    near-duplicates would make all its ordinary words look toxic.
    """

    @F.arrow_udf("struct<words: array<string>, sketch: array<long>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in text_batches(texts):
            all_words, offsets = split_words(texts[chunk])
            for start, end in pairwise(offsets):
                words = all_words[start:end].cast(pa.binary()).to_numpy(False).tolist()
                shingles = map(b" ".join, zip(words, words[1:], words[2:]))
                hashes = sorted(set(map(xxhash.xxh3_64_intdigest, shingles)))[
                    :SKETCH_SIZE
                ]
                rows.append((list(set(words)), [value >> 1 for value in hashes]))
        fields = [("words", pa.list_(pa.string())), ("sketch", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(fields))

    features = stage(
        examples.select("example", "toxic", extract_features("text").alias("of"))
    ).rows
    sketches = features.select("example", F.explode("of.sketch").alias("shingle"))
    first_seen = sketches.groupBy("shingle").agg(F.min("example").alias("example"))
    deduplicated = features.join(
        F.broadcast(first_seen.groupBy("example").count()), "example", "left"
    ).filter(2 * F.coalesce("count", F.lit(0)) >= F.size("of.sketch"))

    n_all, n_toxic = deduplicated.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    n_clean = n_all - n_toxic
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")

    def x_log_x(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    g_statistic = 2 * (
        x_log_x(toxic, clean, n_toxic - toxic, n_clean - clean, n_all)
        - x_log_x(toxic + clean, n_all - toxic - clean, n_toxic, n_clean)
    )
    toxic_terms = (
        deduplicated.select("toxic", F.explode("of.words").alias("term"))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
        .filter(
            (g_statistic >= min_association)
            & (toxic * n_clean >= min_lift * clean * n_toxic)
        )
    )
    return toxic_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _build_vocabulary(examples: DataFrame) -> pa.Array:
    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_batches(batch[0]):
                yield pa.record_batch(
                    {"term": split_words(batch[0][chunk])[0].unique()}
                )

    words = (
        examples.select("text")
        .mapInArrow(extract_distinct_words, "term string")
        .distinct()
    )
    return words.toArrow()["term"].combine_chunks().sort()


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in text_batches(batch[0]):
                np.add.at(counts, count_terms(batch[0][chunk], terms)[1], 1)
        yield pa.record_batch({"term_no": np.arange(len(counts)), "n_docs": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term_no long, n_docs long"
    )
    totals = (
        partial_counts.groupBy("term_no").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    n_docs = np.zeros(len(terms) + 1)
    n_docs[totals["term_no"].to_numpy()] = totals["n_docs"].to_numpy()
    return 1 + np.log((1 + n_docs[-1]) / (1 + n_docs[:-1]))


def _calibrate_model(
    model: ToxicityModel, vectors: DataFrame, keys: np.ndarray
) -> ToxicityModel:
    """Fit Platt scaling to the examples' leave-one-out votes."""

    @F.arrow_udf("double")
    def leave_one_out_vote(
        example_keys: pa.Array, terms: pa.Array, weights: pa.Array
    ) -> pa.Array:
        votes = []
        for example_index, *vector in zip(
            np.searchsorted(keys, example_keys),
            terms.to_numpy(False),
            weights.to_numpy(False),
        ):
            nearest, cosines = model.index.nearest(vector, model.neighbours + 1)
            others = np.flatnonzero(nearest != example_index)[: model.neighbours]
            votes.append(model.vote(nearest[others], cosines[others]))
        return pa.array(votes, pa.float64())

    vote = leave_one_out_vote("example", "vector.terms", "vector.weights").alias("vote")
    votes = (
        vectors.select("example", vote).toArrow().sort_by("example")["vote"].to_numpy()
    )
    n_toxic = model.labels.sum()
    n_clean = (1 - model.labels).sum()
    targets = np.where(model.labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones_like(votes)])

    # Regularise towards the raw vote so the fit stays defined for few examples or a single class.
    prior = np.array([1.0, 0.0])
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        errors = 1 / (1 + np.exp(-inputs @ coefs)) - targets
        step = np.linalg.solve(hessian_bound, inputs.T @ errors + coefs - prior)
        coefs = coefs - step
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NUM_NEIGHBOURS,
    min_association: float = MIN_ASSOCIATION,
    min_lift: float = MIN_LIFT,
    other_weight: float = 0.0,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` in ``labels`` (``doc_id, toxic``).

    Labels that are null or match no document are skipped, and a document with conflicting labels
    is toxic. Duplicate texts become one example with the majority label. With no examples, every
    score is ``ASSUMED_BASE_RATE``.

    Words not selected as toxic terms are weighted by ``other_weight`` times their IDF. With a small
    weight, such as 0.01, every text that shares a word with an example gets neighbours. Predictions
    hardly change, but searches then scan the long posting lists of common words and are tens of
    times slower.
    """
    with temporary_stages(docs.sparkSession):
        examples = stage(_sample_examples(docs, labels, max_examples)).rows
        toxic_terms = _select_toxic_terms(examples, min_association, min_lift)
        terms = _build_vocabulary(examples) if other_weight > 0 else toxic_terms
        term_weights = np.where(
            pc.is_in(terms, toxic_terms).to_numpy(False), 1.0, other_weight
        )
        idf = term_weights * _compute_idf(docs, terms)

        @F.arrow_udf("struct<terms: array<long>, weights: array<double>>")
        def vectorise(texts: pa.Array) -> pa.Array:
            fields = [
                ("terms", pa.list_(pa.int64())),
                ("weights", pa.list_(pa.float64())),
            ]
            return pa.array(
                list(compute_tfidf_vectors(texts, terms, idf)), pa.struct(fields)
            )

        vectors = stage(
            examples.withColumn("vector", vectorise("text")).drop("text")
        ).rows
        table = vectors.toArrow().sort_by("example")
        term_lists, weight_lists = table["vector"].combine_chunks().flatten()
        index = BlockMaxIndex(
            term_lists.flatten().to_numpy(),
            term_lists.value_parent_indices().to_numpy(),
            weight_lists.flatten().to_numpy(),
            len(terms),
        )
        doc_ids = table["doc_id"].to_numpy()
        toxic = table["toxic"].to_numpy()
        base_rate = (toxic.sum() + ASSUMED_BASE_RATE) / (len(toxic) + 1)
        model = ToxicityModel(terms, idf, index, doc_ids, toxic, base_rate, neighbours)
        return _calibrate_model(model, vectors, table["example"].to_numpy())


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the whole text's ``score``, from 0 to 1, and its ``evidence``.

    The evidence lists the neighbours, nearest first, as ``doc_id, toxic, similarity``. A text that
    is null, empty or entirely out of vocabulary has no neighbours, and gets the same score as
    examples with no neighbours.

    The result depends only on the text, so duplicate rows get the same score, other columns are
    ignored, and empty input gives empty output.
    """
    neighbour = pa.struct(
        [("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", "double")]
    )
    result_type = pa.struct(
        [("score", pa.float64()), ("evidence", pa.list_(neighbour))]
    )

    @F.arrow_udf(
        "score double, evidence array<struct<doc_id long, toxic int, similarity double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for vector in compute_tfidf_vectors(texts, model.terms, model.idf):
            nearest, cosines = model.index.nearest(vector, model.neighbours)
            log_odds = model.slope * model.vote(nearest, cosines) + model.intercept
            evidence = zip(model.doc_ids[nearest], model.labels[nearest], cosines)
            rows.append((1 / (1 + np.exp(-log_odds)), list(evidence)))
        return pa.array(rows, result_type)

    return score_texts(text)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the non-holdout labels and return each document's score, prediction and evidence."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.filter(~is_held_out()))
    return docs.select(
        "doc_id", score_toxicity("text", model).alias("toxicity")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.evidence",
    )
