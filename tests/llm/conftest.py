from __future__ import annotations

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from leadlake.llm import bpe
from leadlake.operators.joins import ROWS_PER_SALT_BUCKET_SETTING
from leadlake.session import MAX_BROADCAST_ROWS_SETTING
from tests.llm.support import EDGE_CASE_DOCS, generate_text, write_tables

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "One"),
    (10, "two, WORDS"),
    (9, "two words"),
]
EDGE_CASE_ITEMS += [(4, generate_text(0, 60))]


@pytest.fixture(params=["sf0.01", "odd", "empty"])
def corpus(request, spark, data_root, tmp_path) -> str:
    """Return a directory of realistic, edge-case or empty tables."""
    if request.param == "odd":
        return write_tables(
            tmp_path, documents=EDGE_CASE_DOCS, benchmark=EDGE_CASE_ITEMS * 2
        )
    return (
        write_tables(tmp_path)
        if request.param == "empty"
        else str(data_root / request.param)
    )


@pytest.fixture
def sliced_joins(spark):
    """Force the query plans of a very large corpus: disable lookup broadcasts and salt join keys."""
    spark.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    spark.conf.set(ROWS_PER_SALT_BUCKET_SETTING, "5")
    yield
    spark.conf.unset(MAX_BROADCAST_ROWS_SETTING)
    spark.conf.unset(ROWS_PER_SALT_BUCKET_SETTING)


@pytest.fixture(scope="session")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


@pytest.fixture(scope="session")
def tiktoken_ids(rank_file):
    """Return a function that encodes text to reference token IDs with tiktoken."""
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
