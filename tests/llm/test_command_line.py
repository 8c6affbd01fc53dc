"""Test the CLI for the corpus operators. All text, conversation turns and URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from leadlake.llm.__main__ import main
from tests.llm.support import write_tables
from tests.support import collect_tuples, write_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *options: str):
        main([job, str(tmp_path), str(tmp_path / "result"), *options], spark)
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_writes_output_and_refuses_to_overwrite(run, tmp_path, rank_file, tiktoken_ids):
    write_tables(tmp_path, documents=[(1, "Hello there"), (2, None)])
    tokens_df = run("tokens", "--ranks", str(rank_file))
    with pytest.raises(AnalysisException, match="already exists"):
        run("licenses")
    assert collect_tuples(tokens_df, "doc_id", "token_ids") == [
        (1, tiktoken_ids("Hello there")),
        (2, []),
    ]


def test_urls_job_applies_cli_rules_and_stored_blocklist(run, tmp_path):
    urls = ["http://a.example/x", "http://b.example/private/1", "http://b.example/open"]
    write_tables(
        tmp_path, pages=[(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    write_rows(
        tmp_path / "block_list.parquet",
        "url string",
        [{"url": "https://www.a.example/x/"}],
    )
    result_df = run("urls", "--rule", "block", "B.example", "/private/")
    assert collect_tuples(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_preferences_job_reads_single_table(run, tmp_path):
    turn = {"conv_id": 1, "turn": 0, "role": "assistant"}
    turns = [
        turn | {"text": str(is_chosen), "is_chosen": is_chosen}
        for is_chosen in (True, False)
    ]
    schema = "conv_id long, turn int, role string, text string, is_chosen boolean"
    write_rows(tmp_path / "preferences.parquet", schema, turns)
    assert collect_tuples(run("preferences"), "conv_id", "prompt", "trainable") == [
        (1, "", True)
    ]


@pytest.mark.parametrize("line", ["tokens", "pieces", "urls --rule deny a.example /"])
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(*line.split())
