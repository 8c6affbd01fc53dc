"""k-NN toxicity scoring: index results against brute force, and accuracy on held-out labels."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from leadlake.llm import toxicity
from tests.llm.support import (
    TOXIC_WORDS,
    EDGE_CASE_DOCS,
    DUPLICATE_ID_DOCS,
    generate_text,
    make_table_df,
    with_clashing_columns,
    tokenize_words,
    write_tables,
)
from tests.support import read_rows, collect_rows, collect_tuples

LABELS = [(n, int(n % 3 == 0)) for n in range(100, 400)]
DOCS = [
    (
        n,
        generate_text(n, 50)
        + f" {TOXIC_WORDS[n % 4]} {TOXIC_WORDS[n // 4 % 4]}" * toxic * (1 + n % 5),
    )
    for n, toxic in LABELS
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", DOCS + EDGE_CASE_DOCS + DUPLICATE_ID_DOCS)
    )
    invalid_labels = [(None, 1), (50, None), (999, 1), (102, 0)]
    return toxicity.fit(
        docs_df, make_table_df(spark, "labels", LABELS + LABELS[:9] + invalid_labels)
    )


@pytest.mark.parametrize("k", [1, 5, 40])
def test_index_returns_exact_top_k_and_breaks_ties_by_position(k):
    rng = np.random.default_rng(k)
    # Multiples of 0.25 sum without rounding error, so ties are common.
    dense = rng.integers(1, 5, (3_000, 30)) / 4 * (rng.random((3_000, 30)) < 0.05)
    examples, terms = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(terms, examples, dense[examples, terms], n_terms=30)
    for query in dense[:150]:
        scores = dense @ query
        top_k = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n]]
        neighbours, cosines = index.nearest(
            (np.flatnonzero(query), query[query > 0]), k
        )
        assert (neighbours.tolist(), cosines.tolist()) == (
            top_k,
            scores[top_k].tolist(),
        )


def test_fit_selects_toxic_terms_from_labels(model):
    assert model.terms.to_pylist() == sorted(TOXIC_WORDS)
    assert sorted(zip(model.doc_ids.tolist(), model.labels.tolist())) == LABELS


def test_evidence_lists_examples_with_highest_cosine_similarity(spark, model):
    corpus = [
        set(tokenize_words(text))
        for _, text in DOCS + EDGE_CASE_DOCS + DUPLICATE_ID_DOCS
    ]
    idf = {
        t: 1 + math.log((1 + len(corpus)) / (1 + sum(t in c for c in corpus)))
        for t in TOXIC_WORDS
    }

    def vectorize(text: str) -> np.ndarray:
        counts = Counter(tokenize_words(text))
        weights = np.array(
            [counts[t] and (1 + math.log(counts[t])) * idf[t] for t in TOXIC_WORDS]
        )
        return weights / (np.linalg.norm(weights) or 1)

    query = f"You {TOXIC_WORDS[0].upper()}, you {TOXIC_WORDS[0]} {TOXIC_WORDS[2]}!"
    cosines = {doc_id: vectorize(text) @ vectorize(query) for doc_id, text in DOCS}
    query_df = make_table_df(spark, "documents", [(1, query)])
    ((result,),) = collect_tuples(
        query_df.select(toxicity.score_toxicity("text", model))
    )
    similarities = [neighbour["similarity"] for neighbour in result["evidence"]]
    assert similarities == pytest.approx(
        sorted(cosines.values())[::-1][: toxicity.NUM_NEIGHBOURS]
    )
    assert similarities == pytest.approx(
        [cosines[neighbour["doc_id"]] for neighbour in result["evidence"]]
    )
    assert result["score"] > 0.9


@pytest.mark.parametrize("other_weight", [0.0, 0.01])
def test_scores_match_brute_force(spark, other_weight):
    queries = [
        (n, generate_text(n, 40) + f" {TOXIC_WORDS[n % 4]}" * (n % 2))
        for n in range(900, 920)
    ]
    docs_df = make_table_df(spark, "documents", DOCS + queries)
    fitted = toxicity.fit(
        docs_df, make_table_df(spark, "labels", LABELS), other_weight=other_weight
    )

    counts = [Counter(tokenize_words(text)) for _, text in DOCS + queries]
    terms = sorted(set().union(*counts[: len(DOCS)]))
    dense = np.array([[tf[t] and 1 + math.log(tf[t]) for t in terms] for tf in counts])
    dense *= 1 + np.log((1 + len(dense)) / (1 + (dense > 0).sum(axis=0)))
    dense *= [1 if term in TOXIC_WORDS else other_weight for term in terms]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True).clip(1e-12)
    labels = np.array([label for _, label in LABELS])
    prior_weight = toxicity.BASE_RATE_WEIGHT

    scored_df = docs_df.select("doc_id", toxicity.score_toxicity("text", fitted))
    for vector, (_, result) in list(zip(dense, collect_tuples(scored_df), strict=True))[
        len(DOCS) :
    ]:
        cosines = dense[: len(DOCS)] @ vector
        top_k = [
            n for n in np.argsort(-cosines)[: toxicity.NUM_NEIGHBOURS] if cosines[n]
        ]
        weights = cosines[top_k] ** 2
        toxic_rate = (weights @ labels[top_k] + prior_weight * fitted.base_rate) / (
            weights.sum() + prior_weight
        )
        log_odds = (
            fitted.slope * math.log(toxic_rate / (1 - toxic_rate)) + fitted.intercept
        )
        assert result["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
        similarities = [neighbour["similarity"] for neighbour in result["evidence"]]
        assert similarities == pytest.approx(cosines[top_k].tolist())
        assert similarities or not other_weight


def test_edge_cases_score_non_toxic_and_toxic_word_ending_long_text_is_detected(
    spark, model
):
    rows = [
        *EDGE_CASE_DOCS,
        *DUPLICATE_ID_DOCS,
        (77, f"{generate_text(7, 100_000)} {TOXIC_WORDS[1]}"),
    ]
    docs_df = make_table_df(spark, "documents", rows)
    scores = collect_rows(
        docs_df.select(
            "doc_id", toxicity.score_toxicity("text", model)["score"].alias("score")
        )
    )
    assert len(scores) == len(rows) and all(0 < row["score"] < 1 for row in scores)
    assert [row["doc_id"] for row in scores if row["score"] >= 0.5] == [77]


def test_fit_respects_max_examples_and_accepts_single_class(spark):
    labels_df = make_table_df(
        spark, "labels", [(doc_id, 0) for doc_id, _ in DOCS + EDGE_CASE_DOCS]
    )
    fitted = toxicity.fit(
        make_table_df(spark, "documents", DOCS + EDGE_CASE_DOCS),
        labels_df,
        max_examples=20,
    )
    assert len(fitted.labels) == 20 and fitted.base_rate < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in LABELS]
    original_scores, flipped_scores = (
        collect_tuples(
            toxicity.toxicity_scores(spark, folder),
            "doc_id",
            "held_out",
            "predicted",
            "score",
        )
        for folder in (
            write_tables(tmp_path / "true", documents=DOCS, labels=LABELS),
            write_tables(tmp_path / "false", documents=DOCS, labels=flipped_labels),
        )
    )
    assert original_scores == flipped_scores
    assert [row[:3] for row in original_scores] == [
        (n, is_held_out(n), toxic) for n, toxic in LABELS
    ]


@pytest.mark.parametrize(
    "docs", [[], EDGE_CASE_DOCS], ids=["no documents", "no labels"]
)
def test_scores_default_to_assumed_base_rate_without_examples(spark, tmp_path, docs):
    scores_df = toxicity.toxicity_scores(spark, write_tables(tmp_path, documents=docs))
    expected = [toxicity.ASSUMED_BASE_RATE] * len(docs)
    assert [row["score"] for row in collect_rows(scores_df)] == pytest.approx(expected)


def test_scores_are_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(folder / "labels.parquet")
    }
    scores = collect_rows(toxicity.toxicity_scores(spark, str(folder)))
    held_out = [
        row for row in scores if row["held_out"] and row["doc_id"] in true_labels
    ]
    confusion = Counter(
        (row["predicted"], true_labels[row["doc_id"]]) for row in held_out
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.8
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.7
    toxic_rate = mean(true_labels[row["doc_id"]] for row in held_out)
    assert mean(row["score"] for row in held_out) == pytest.approx(toxic_rate, abs=0.02)
