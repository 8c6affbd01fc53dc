"""Tests for URL rules and block lists. All URLs and credentials are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from leadlake.llm.url_filter import Rule, normalise_url, filter_urls
from leadlake.session import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import collect_rows, collect_tuples

CANONICAL_URL_CASES = {
    "HTTPS://pat:secret@WWW.Site.test:443/a/b#top": "site.test/a/b",
    "http://site.test./a//./c/../b/index.html": "site.test/a/b",
    "http://site.test/%61/B+c": "site.test/a/B%2Bc",
    "http://site.test/a%2Fb/%zz": "site.test/a%2Fb/%25zz",
    "http://site.test:8080?b=2&utm_source=x&a=1&": "site.test:8080?a=1&b=2",
    "http://site.test/../?ref=x#?y": "site.test",
    "site.test/a": None,
    "file:///a": None,
    None: None,
}
RULES = [
    Rule("allow", "test", "/"),
    Rule("block", "site.test", "/shop"),
    Rule("allow", "site.test", "/shop/open"),
    Rule("allow", "tie.example", "/"),
    Rule("block", "example", "/ties"),
]


def run_url_filter(
    spark, urls: list[str | None], blocked_urls: list[str | None], *rules, **options
):
    pages_df = create_local_df(spark, enumerate(urls), "page_id long, url string")
    block_list_df = create_local_df(
        spark, [(url,) for url in blocked_urls], "url string"
    )
    return filter_urls(
        *map(with_clashing_columns, (pages_df, block_list_df)), rules, **options
    )


def test_normalise_url_returns_canonical_form(spark):
    urls_df = create_local_df(
        spark, [(url,) for url in CANONICAL_URL_CASES], "url string"
    )
    assert (
        dict(collect_tuples(urls_df.select("url", normalise_url(F.col("url")))))
        == CANONICAL_URL_CASES
    )


def test_applies_longest_matching_rule_and_falls_back_to_block_list(spark):
    cases = {
        "http://A.Site.test/shop/x?q": (
            "a.site.test",
            "/shop/x",
            "site.test/shop",
            "block",
        ),
        "x://site.test/shop/open": (
            "site.test",
            "/shop/open",
            "site.test/shop/open",
            "allow",
        ),
        "http://website.test/shop": ("website.test", "/shop", "test/", "allow"),
        "http://site.test/Shop": ("site.test", "/Shop", "test/", "allow"),
        "http://tie.example/ties": ("tie.example", "/ties", "example/ties", "block"),
        "http://site.test?to=http://x/y": ("site.test", "", None, "block"),
        "http://\xc9.example#/a": ("\xc9.example", "", None, "block"),
        "site.test/shop": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, list(cases), list(cases), *RULES)
    verdicts = collect_tuples(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in verdicts] == list(cases.values())


@pytest.mark.parametrize(
    "max_blocks", [1, 1 << 19], ids=["a full filter", "a sparse filter"]
)
def test_block_list_has_no_false_positives_or_negatives(spark, capsys, max_blocks):
    numbers = [*range(3_000), *[0] * 1_500]
    blocked_urls = [f"https://www.site.test/{n}/" for n in range(0, 3_000, 3)] * 2
    result_df = run_url_filter(
        spark,
        [f"http://site.test/{n}" for n in numbers],
        blocked_urls,
        max_blocks=max_blocks,
    )
    assert [
        is_listed for _, is_listed in collect_tuples(result_df, "page_id", "listed")
    ] == [n % 3 == 0 for n in numbers]
    result_df.explain()
    assert not re.search("Python|Arrow|SortMergeJoin", capsys.readouterr().out)


def test_rules_with_block_list_match_brute_force(spark):
    hosts = [
        "site.test",
        "a.site.test",
        "website.test",
        "tie.example",
        "b.example",
        "c.invalid",
    ]
    prefixes = ["", "/shop", "/shop/open", "/Shop", "/ties", "/other"]
    host_paths = [
        (host, f"{prefix}/{n}")
        for host, prefix, n in product(hosts, prefixes, range(20))
    ]
    blocked_host_paths = set(random.Random(9).sample(host_paths, 200))

    def compute_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        is_listed = (host, path) in blocked_host_paths
        _, verdict, rule = max(
            matching_rules, default=(0, "block" if is_listed else "allow", None)
        )
        return host, path, rule, is_listed, verdict

    urls = [f"http://{host.upper()}{path}#top" for host, path in host_paths]
    blocked_urls = [
        f"https://{host}{path}" for host, path in sorted(blocked_host_paths)
    ]
    result_df = run_url_filter(spark, urls, blocked_urls, *RULES, max_blocks=1)
    expected = sorted(compute_expected_row(*host_path) for host_path in host_paths)
    assert (
        sorted(collect_tuples(result_df, "host", "path", "rule", "listed", "verdict"))
        == expected
    )


def test_keeps_duplicate_rows_with_null_ids_and_long_urls(spark):
    url = "http://site.test/" + "a/" * 20_000
    pages_df = create_local_df(spark, [(None, url)] * 3, "page_id long, url string")
    assert [
        row["verdict"] for row in collect_rows(filter_urls(pages_df, pages_df))
    ] == ["block"] * 3


def test_handles_empty_pages_or_block_list(spark):
    assert collect_tuples(
        run_url_filter(spark, ["http://site.test"], []), "verdict"
    ) == [("allow",)]
    assert collect_tuples(run_url_filter(spark, [], ["http://site.test"], *RULES)) == []
