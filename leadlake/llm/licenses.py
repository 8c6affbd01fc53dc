"""Detect license texts, notices and names in documents by template matching.

Templates use the SPDX license list markup. Text between ``<<beginOptional>>`` and
``<<endOptional>>`` is optional, ``<<var;name="...";match="...">>`` marks a replaceable region, and
all other text is mandatory. Each template is compiled into a word-level automaton, so case,
punctuation and line breaks are ignored, while a single changed mandatory word prevents a match.

An automaton runs only on documents that contain all of its mandatory words. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leadlake.llm.arrays import BATCH_BYTES, split_words, text_batches

# Confidence, by match kind, that the license applies to the document itself.
CONFIDENCE = {"name": 0.5, "notice": 0.8, "text": 1.0}
# ID for out-of-vocabulary words. In a transition, it is a wildcard that matches any word.
ANY_WORD = -1


class Template(NamedTuple):
    label: str
    kind: str
    markup: str


_AS_IS = """<<var;name="this";match="THE|THIS">> SOFTWARE IS PROVIDED"""
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="files";match="this software and associated documentation files|this source file">>
    (the "Software"), to deal in the Software without restriction, including
    <<beginOptional>>without limitation<<endOptional>> the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice
    <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies
    or substantial portions of the Software. {_AS_IS} "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
    OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND <<var;name="n";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT
    SHALL <<var;name="holder";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
    WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
    THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = f"""Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies. {_AS_IS} "AS IS" AND
    <<var;name="holder";match=".+">> <<var;name="verb";match="DISCLAIMS|DISCLAIM">> ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
    IN NO EVENT SHALL <<var;name="holder";match=".+">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
    OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met:
    <<var;name="bullet";match=".{0,1}">> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";match=".{0,1}">> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution. """
_BSD_NO_ENDORSEMENT = """<<var;name="bullet";match=".{0,1}">> Neither the name of
    <<var;name="holder";match=".+">> nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = f"""{_AS_IS} <<beginOptional>>BY <<var;name="holder";match=".+">><<endOptional>>
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL <<var;name="holder";match=".+">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_LICENSED_UNDER = """<<var;name="verb";match="licensed|released|distributed|published|available|modify it">>
    under <<beginOptional>>the terms of<<endOptional>>
    <<beginOptional>><<var;name="article";match="the|a|an">><<endOptional>>"""
_VERSION = "<<beginOptional>>version<<endOptional>>"

# GNU license label -> (qualifier before "General Public License", accepted version spellings).
_GNU = {
    "gpl-2.0": ("", "2|2.0|v2"),
    "gpl-3.0": ("", "3|3.0|v3"),
    "lgpl-2.1": ("Lesser", "2.1|v2.1"),
    "lgpl-3.0": ("Lesser", "3|3.0|v3"),
    "agpl-3.0": ("Affero", "3|3.0|v3"),
}
# Creative Commons license abbreviation -> full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_GRANT + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template(
        "mit",
        "notice",
        f'{_LICENSED_UNDER} MIT <<var;name="license";match="License|Licence">>',
    ),
    Template(
        "apache-2.0", "notice", f"{_LICENSED_UNDER} Apache License, {_VERSION} 2.0"
    ),
    Template(
        "mpl-2.0",
        "notice",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "notice",
        "free and unencumbered software released into the public domain",
    ),
    Template(
        "cc0-1.0",
        "notice",
        f"{_LICENSED_UNDER} CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
    Template("all-rights-reserved", "notice", "All rights reserved"),
    *(
        Template(
            label,
            "notice",
            f"""{_LICENSED_UNDER} GNU {variant} General Public License
            <<beginOptional>>as published by the Free Software Foundation,<<endOptional>>
            <<beginOptional>>either<<endOptional>> {_VERSION} <<var;name="n";match="{versions}">>""",
        )
        for label, (variant, versions) in _GNU.items()
    ),
    *(
        Template(
            f"cc-{short_name}-{version}",
            "notice",
            f'{_LICENSED_UNDER} <<var;name="n";match="CC {short_name}|Creative Commons {full_name}">> {version}',
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
)


class Automaton:
    """A nondeterministic finite automaton (NFA) that accepts word sequences matching a template.

    A region's ``match`` is ``.+``, ``.*``, ``.{min,max}`` with bounds counted in words, or a list
    of alternatives separated by ``|``. The template's words are assigned IDs in ``vocabulary``.
    """

    def __init__(self, markup: str, vocabulary: dict[str, int]):
        self._vocabulary = vocabulary
        self._steps: list[list[tuple[int, int]]] = []
        self._skips: list[list[int]] = []
        self.mandatory: set[int] = set()

        state, open_optionals = self._new_state(), []
        for part in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
            if part.startswith("<<beginOptional"):
                open_optionals.append(state)
            elif part == "<<endOptional>>" and open_optionals:
                state = self._joined([open_optionals.pop(), state])
            elif region := re.fullmatch(r'<<var;.*match="(.*)">>', part, re.DOTALL):
                state = self._replaceable(state, region[1])
            elif part.startswith("<<"):
                raise ValueError(f"unexpected markup {part}")
            else:
                word_ids = self._numbered(part)
                state = self._chain(state, word_ids)[-1]
                self.mandatory.update([] if open_optionals else word_ids)
        if open_optionals or not self.mandatory:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )
        self._final = state

        # Epsilon transitions only go forward, so one reverse pass computes every epsilon closure.
        self._reach: dict[int, set[int]] = {}
        for state in reversed(range(len(self._steps))):
            self._reach[state] = {state}.union(
                *(self._reach[target] for target in self._skips[state])
            )
        self._openers = {
            word_id for state in self._reach[0] for word_id, _ in self._steps[state]
        }

    def _new_state(self) -> int:
        self._steps.append([])
        self._skips.append([])
        return len(self._steps) - 1

    def _numbered(self, text: str) -> list[int]:
        words = split_words(pa.array([text]))[0].to_pylist()
        return [
            self._vocabulary.setdefault(word, len(self._vocabulary)) for word in words
        ]

    def _chain(self, state: int, word_ids: list[int]) -> list[int]:
        states = [state]
        for word_id in word_ids:
            states.append(self._new_state())
            self._steps[states[-2]].append((word_id, states[-1]))
        return states

    def _joined(self, end_states: list[int]) -> int:
        merged_state = self._new_state()
        for end_state in end_states:
            self._skips[end_state].append(merged_state)
        return merged_state

    def _replaceable(self, state: int, pattern: str) -> int:
        pattern = {".+": ".{1,}", ".*": ".{0,}"}.get(pattern, pattern)
        if bounds := re.fullmatch(r"\.\{(\d+),(\d*)\}", pattern):
            min_words = int(bounds[1])
            if bounds[2]:
                max_words = max(min_words, int(bounds[2]))
                return self._joined(
                    self._chain(state, [ANY_WORD] * max_words)[min_words:]
                )
            # Give the loop its own state so that paths bypassing the region cannot enter it.
            loop_state = self._joined([self._chain(state, [ANY_WORD] * min_words)[-1]])
            self._steps[loop_state].append((ANY_WORD, loop_state))
            return loop_state
        if re.search(r"[\\\[\](){}?*+^$]", pattern):
            raise ValueError(
                f"a region takes plain wordings or a number of words, not {pattern}"
            )
        alternatives = map(self._numbered, pattern.split("|"))
        return self._joined(
            [self._chain(state, word_ids)[-1] for word_ids in alternatives]
        )

    def find(self, word_ids: list[int]) -> dict[int, int]:
        """Return a mapping from the first to the last word index of each match.

        Wildcards are non-greedy, so a match does not extend from one license text into the next.
        Among matches with the same number of wildcard words, the longest is returned.
        """
        matches: dict[int, int] = {}
        min_wildcards: dict[int, int] = {}
        # Best path to each active state, as (wildcard words consumed, start index).
        active: dict[int, tuple[int, int]] = {}
        starts_with_wildcard = ANY_WORD in self._openers
        for idx, word_id in enumerate(word_ids):
            if starts_with_wildcard or word_id in self._openers:
                for state in self._reach[0]:
                    active[state] = min(active.get(state, (0, idx)), (0, idx))
            elif not active:
                continue
            previous, active = active, {}
            for state, (n_wildcards, start) in previous.items():
                for expected_id, next_state in self._steps[state]:
                    if expected_id in (word_id, ANY_WORD):
                        path = (n_wildcards + (expected_id == ANY_WORD), start)
                        for target in self._reach[next_state]:
                            active[target] = min(active.get(target, path), path)
            if self._final in active:
                n_wildcards, start = active[self._final]
                if n_wildcards <= min_wildcards.get(start, n_wildcards):
                    matches[start], min_wildcards[start] = idx, n_wildcards
        return matches


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``license_scan``, a struct of ``n_words``, ``score`` and ``matches``, to every row.

    Each match is ``label, kind, first_word, last_word``, with zero-based word indices. The score is
    the highest ``CONFIDENCE`` among the matches, or 0 if there are none. Matches of different
    templates may overlap. Null text has zero words. Duplicate rows and other columns are preserved.

    Texts are scanned in full regardless of length. Empty input produces an empty DataFrame.
    """
    vocabulary: dict[str, int] = {}
    automata = [
        (template, Automaton(template.markup, vocabulary)) for template in templates
    ]
    known_words = pa.array(list(vocabulary), pa.string())
    result_schema = StructType.fromDDL(
        "n_words long, score double,"
        " matches array<struct<label string, kind string, first_word long, last_word long>>"
    )
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def scan_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for batch_slice in text_batches(texts):
            all_words, offsets = split_words(texts[batch_slice])
            all_word_ids = (
                pc.index_in(all_words, known_words).fill_null(ANY_WORD).to_numpy()
            )
            for word_ids in np.split(all_word_ids, offsets)[1:-1]:
                present_ids = set(word_ids[word_ids != ANY_WORD].tolist())
                matches = [
                    (template.label, template.kind, first, last)
                    for template, automaton in automata
                    if automaton.mandatory <= present_ids
                    for first, last in automaton.find(word_ids.tolist()).items()
                ]
                score = max(
                    (CONFIDENCE[kind] for _, kind, _, _ in matches), default=0.0
                )
                rows.append((len(word_ids), score, matches))
        return pa.array(rows, arrow_type)

    return docs.withColumn("license_scan", scan_texts("text"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and where it mentions the three base license names."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    matches = F.col("license_scan.matches")
    name_matches = F.filter(matches, lambda match: match["kind"] == "name")

    def format_labels(matches_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches_col["label"])), ",")

    return scan_licenses(docs).select(
        "doc_id",
        "license_scan.n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        "license_scan.score",
        matches,
    )
