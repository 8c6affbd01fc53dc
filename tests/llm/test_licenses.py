"""Tests for license templates and their automata. All copyright holders are fictional."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from leadlake.llm import licenses
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    generate_text,
    make_table_df,
    with_clashing_columns,
    tokenize_words,
    write_tables,
)
from tests.support import collect_rows, collect_tuples

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")

ISC_TEXT = """// Copyright 2031 Example Widgets
// Permission to use, copy, modify, and/or distribute this software for any purpose with or without
// fee is hereby granted, provided that the above copyright notice and this permission notice appear
// in all copies. The software is provided "as is" and Example Widgets disclaims all warranties with
// regard to this software including all implied warranties of merchantability and fitness. In no
// event shall Example Widgets be liable for any special, direct, indirect, or consequential damages
// or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
// contract, negligence or other tortious action, arising out of or in connection with the use or
// performance of this software."""

LICENSE_CASES = {
    ISC_TEXT: ("isc", 1.0),
    ISC_TEXT.replace("and/or", "and"): ("isc", 1.0),
    ISC_TEXT.replace("Example Widgets", "the authors and all their cats"): ("isc", 1.0),
    ISC_TEXT.replace("Example Widgets", generate_text(1, 40)): ("isc", 1.0),
    ISC_TEXT.replace("Example Widgets", generate_text(2, 6_000)): ("isc", 1.0),
    ISC_TEXT.replace("for any purpose", "for no purpose"): ("", 0.0),
    ISC_TEXT.replace("is hereby granted", "is not hereby granted"): ("", 0.0),
    ISC_TEXT.replace("shall Example Widgets be", "shall be"): ("", 0.0),
    ISC_TEXT.removesuffix("software."): ("", 0.0),
    "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.8),
    "Released under the GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.8),
    "Licensed under CC BY-NC 4.0.": ("cc-by-nc-4.0", 0.8),
    "They argued about the MIT\nlicense.": ("mit", 0.5),
    "Submit license plates, or an MIT licens\xe9.": ("", 0.0),
}


def expected_base_matches(doc_id: int, text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (idx, label)
        for phrase, label in BASE_PHRASES.items()
        for idx, word in enumerate(words)
        if phrase.startswith(word)
        and words[idx : idx + len(phrase.split())] == phrase.split()
    ]
    starts = [idx for idx, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = (min(starts, default=None), max(starts, default=None))
    return (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("a a b", "aab"),
        ("a <<beginOptional>>b<<endOptional>> c", "ab?c"),
        (
            "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> a",
            "a(bc?)?a",
        ),
        ('a <<var;name="x";match=".{1,2}">> b', "a.{1,2}b"),
        ('<<var;name="x";match=".+">> c c', ".+cc"),
        (
            'b <<var;name="x";match="a b|c">> b <<beginOptional>>a<<endOptional>>',
            "b(ab|c)ba?",
        ),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    vocabulary = {}
    automaton = licenses.Automaton(markup, vocabulary)
    for text in map("".join, product("abcd", repeat=6)):
        matches = automaton.find(
            [vocabulary.get(word, licenses.ANY_WORD) for word in text]
        )
        assert bool(matches) == bool(re.search(pattern, text))
        assert all(
            re.fullmatch(pattern, text[first : last + 1])
            for first, last in matches.items()
        )


@pytest.mark.parametrize("pattern", [".+", ".*", ".{35,}", ".{2,40}", ".{0,5000}"])
def test_wildcard_enforces_only_declared_length_bounds(pattern):
    vocabulary = {}
    automaton = licenses.Automaton(
        f'a <<var;name="x";match="{pattern}">> b', vocabulary
    )
    for n_words in (0, 1, 2, 31, 34, 35, 40, 41, 5_000, 5_001):
        word_ids = [vocabulary["a"], *[licenses.ANY_WORD] * n_words, vocabulary["b"]]
        expected = {0: n_words + 1} if re.fullmatch(pattern, "x" * n_words) else {}
        assert automaton.find(word_ids) == expected


def test_copyright_holder_wildcard_does_not_extend_into_next_license():
    vocabulary = {}
    (markup,) = (
        template.markup for template in licenses.TEMPLATES if template.label == "isc"
    )
    automaton = licenses.Automaton(markup, vocabulary)
    text = ISC_TEXT[ISC_TEXT.index("Permission") :]
    word_ids = [
        vocabulary.get(word, licenses.ANY_WORD) for word in tokenize_words(text)
    ]
    n = len(word_ids)
    assert automaton.find(word_ids + word_ids) == {0: n - 1, n: 2 * n - 1}
    assert automaton.find(word_ids + word_ids[5:]) == {0: n - 1}
    assert automaton.find(word_ids[:-5] + word_ids) == {n - 5: 2 * n - 6}


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<b>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        licenses.Automaton(markup, {})


@pytest.mark.parametrize("pattern", ["[0-9]{4}", "Materials?", "(a|b) c", r"\d+"])
def test_rejects_unsupported_regex_patterns(pattern):
    with pytest.raises(ValueError, match="plain wordings"):
        licenses.Automaton(f'since <<var;name="year";match="{pattern}">>', {})


def test_only_optional_and_replaceable_text_may_differ(spark, tmp_path):
    findings_df = licenses.license_findings(
        spark, write_tables(tmp_path, documents=enumerate(LICENSE_CASES))
    )
    assert [
        row[1:] for row in collect_tuples(findings_df, "doc_id", "labels", "score")
    ] == list(LICENSE_CASES.values())


def test_counts_all_matches_within_document_boundaries(spark, tmp_path):
    texts = [
        "mit MIT license; mit-license, GNU General Public License",
        "ends in mit",
        "license",
    ]
    findings_df = licenses.license_findings(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert collect_tuples(findings_df, *BASE_COLUMNS) == [
        (0, 9, 3, 1, 6, "gpl,mit"),
        (1, 3, 0, None, None, ""),
        (2, 1, 0, None, None, ""),
    ]


def test_corpus_findings_match_reference(spark, corpus):
    findings = collect_rows(licenses.license_findings(spark, corpus))
    assert sorted(
        tuple(row[name] for name in BASE_COLUMNS) for row in findings
    ) == sorted(expected_base_matches(*doc) for doc in read_documents(corpus))
    for row in findings:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) if row["labels"] else (row["score"] == 0)


def test_scan_preserves_input_rows_and_columns(spark):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", DUPLICATE_ID_DOCS)
    )
    scanned = collect_rows(
        licenses.scan_licenses(docs_df.withColumn("license_scan", F.lit("stale")))
    )
    assert [row.pop("license_scan")["n_words"] for row in scanned] == [
        40,
        40,
        40,
        40,
        0,
    ]
    assert scanned == collect_rows(docs_df)
