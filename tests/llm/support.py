"""Small test corpora and helpers. All text, including the placeholder toxic words, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.session import create_local_df
from tests.support import read_rows, write_rows

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
TOXIC_WORDS = ["zorblat", "quenk", "vrisk", "plonthe"]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    bits block box canonical carried count cut digest doc example fingerprint hash host kept key
    length listed n_hit n_words page part path prefix_hash rank row row_no rule score segment spans
    term text_hash toxic toxicity trip verdict word _slice _slices
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(seed: int, n_words: int, per_line: int = 10) -> str:
    """Generate lines of words from a 3,000-word vocabulary, deterministically for a given seed."""
    words = [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(3_000), k=n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "\xc9t\xe9 \xe0 la mer",
    "\xe9t\xe9 \xe0 la MER",
    "\N{KELVIN SIGN} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} \U0001f600",
    "nul\0inside and no\xa0break\x1cor\x85next",
    "<|endoftext|> it's 100%!!!",
    "x" * 50_000,
    generate_text(0, 150_000),
]
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS, start=-3))
# A duplicate row, an ID with two different texts, and rows with null IDs.
DUPLICATE_ID_DOCS = [(50, generate_text(50, 40))] * 2 + [(50, generate_text(51, 40))]
DUPLICATE_ID_DOCS += [(None, generate_text(52, 40)), (None, None)]


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[table_name])


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    ]
    return rows.withColumns({name: F.lit("extra") for name in extra_columns})


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        columns = StructType.fromDDL(schema).names
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        write_rows(folder / f"{name}.parquet", schema, rows)
    return str(folder)


def read_documents(folder: Path | str) -> list[tuple[int, str | None]]:
    return [
        (row["doc_id"], row["text"])
        for row in read_rows(Path(folder, "documents.parquet"))
    ]
