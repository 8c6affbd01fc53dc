"""Test collocation mining against brute-force n-gram counts. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from leadlake.llm import collocations, parcels
from leadlake.llm.collocations import (
    PrefixHasher,
    PartitionSizes,
    frequent_phrases,
    mine_collocations,
)
from leadlake.session import create_local_df, stage
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, with_clashing_columns
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)

# Force blocks of only a few lines, frequent fingerprint collisions and a multi-hop shuffle.
SMALL_SIZES = PartitionSizes(
    block_bytes=700, words_per_bucket=50, fingerprint_bits=1, bits_per_hop=3
)


def make_docs_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def count_ngrams(rows, max_words=5) -> tuple[Counter, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts, totals


def expected_collocations(
    rows, min_count, covered_percent=100, top=2_000
) -> list[tuple]:
    counts, totals = count_ngrams(rows)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    }
    by_lang = {lang: [] for lang in totals}
    for (lang, words), freq in candidates.items():
        phrase, n = " ".join(words), totals[lang]
        if not any(
            f" {phrase} " in f" {' '.join(longer)} "
            and 100 * longer_freq >= covered_percent * freq
            for (other_lang, longer), longer_freq in candidates.items()
            if other_lang == lang and len(longer) > len(words)
        ):
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                (counts[lang, left], counts[lang, right]) for left, right in splits
            ]
            left, right = min(
                split_counts, key=lambda pair: 1000 * freq * n // (pair[0] * pair[1])
            )
            by_lang[lang].append(
                (phrase, freq, left, right, n, 1000 * freq * n // (left * right))
            )
    return sorted(
        (lang, rank, *row)
        for lang, scored in by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top
    )


def generate_docs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    parts = [*"aAbc\xc9\xe9\U0001f600￮", "x\0", "x", "new York city"]
    parts += ["q r s t u v", "z z z"]
    separators = [" "] * 12 + [
        "  ",
        "\t",
        ", ",
        ".",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "\xa0",
    ]

    def make_text() -> str:
        return "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(90))
        )

    return [
        (rng.choice(["en", "en", "", "und", None]), make_text()) for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("sizes", "covered_percent", "top"),
    [(PartitionSizes(), 100, 2_000), (SMALL_SIZES, 60, 7)],
)
def test_collocations_match_brute_force(spark, sizes, covered_percent, top):
    rows = generate_docs(1)
    result_df = mine_collocations(
        make_docs_df(spark, rows), 4, 5, covered_percent, top, sizes
    )
    assert collect_tuples(result_df) == expected_collocations(
        rows, 4, covered_percent, top
    )


def test_counts_are_exact_despite_fingerprint_collisions(spark):
    rows = generate_docs(2)
    counts, totals = count_ngrams(rows, max_words=3)
    expected = [
        (lang, " ".join(words), freq, totals[lang])
        for (lang, words), freq in counts.items()
    ]
    result_df = frequent_phrases(make_docs_df(spark, rows), 2, 3, SMALL_SIZES)
    assert collect_tuples(result_df) == sorted(row for row in expected if row[2] >= 2)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, text) for text in EDGE_CASE_TEXTS[:-1] * 3 + EDGE_CASE_TEXTS[-1:]
    ] + [("xx", None)]
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    docs_df = docs_df.withColumnsRenamed({"bits": "phrase", "box": "a", "doc": "n"})
    result_df = mine_collocations(
        docs_df, min_count=3, sizes=PartitionSizes(block_bytes=100_000)
    )
    assert collect_tuples(result_df) == expected_collocations(rows, 3)


@pytest.mark.parametrize("rows", [[], [("en", None), ("en", " .")], [("en", "one")]])
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    result_df = mine_collocations(make_docs_df(spark, rows), min_count=1)
    assert result_df.isEmpty()
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]


def test_realistic_documents_match_brute_force_and_sql(spark, data_root):
    folder = data_root / "sf0.01"
    result_df = stage(collocations.top_collocations(spark, str(folder))).rows
    rows = [
        (row["lang"], row["text"]) for row in read_rows(folder / "documents.parquet")
    ]
    assert collect_tuples(result_df) == expected_collocations(rows, 100) != []
    assert_same_rows(
        collect_rows(result_df), run_sql(folder, collocations.TOP_COLLOCATIONS_SQL)
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n = 10**15 + 7
    freq = 10**11 + 3
    left = 3 * 10**13 + 1
    right = 7 * 10**11 + 9
    rows = [("en", "of the", freq, n), ("en", "of", left, n), ("en", "the", right, n)]
    counts_df = create_local_df(
        spark, rows, "lang string, phrase string, occurrences long, n long"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert collect_tuples(mine_collocations(counts_df), "score") == [
        (1000 * freq * n // (left * right),)
    ]


def test_equal_windows_have_equal_hashes_at_any_offset():
    values = np.random.default_rng(0).integers(1, 4, 500).astype(np.uint64)
    starts = np.arange(496)
    hashes = PrefixHasher(values).of(starts, starts + 5)
    windows = [tuple(values[start : start + 5]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@pytest.mark.parametrize("highest", [1, 255, 257, 2**40, 2**63 - 1])
def test_shuffle_encoding_preserves_records(highest):
    records = np.random.default_rng(0).integers(0, highest, (3, 1_000))
    encoded = parcels.ShuffleRoute(highest, low_bits=2, bits_per_hop=4).send(records)
    assert encoded.num_rows <= 16
    assert sorted(parcels.decode_records(encoded).T.tolist()) == sorted(
        records.T.tolist()
    )
