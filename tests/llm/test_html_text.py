"""Tests for main text extraction from HTML. All sites and user comments are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from html import unescape
from itertools import product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlake.llm import html_text
from tests.llm.support import (
    generate_text,
    make_table_df,
    with_clashing_columns,
    write_tables,
)
from tests.support import read_rows, collect_tuples

MARKUP_CASES = {
    "<p>One  <b>bold</b>\n word<p>Two<br>Three": "One bold word\nTwo\nThree",
    "<p>&lt;p&gt; &amp;amp; &#x41;&#66; caf&eacute;": "<p> &amp; AB caf\xe9",
    "<title>Tab</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->Text": "Text",
    '<p title="a > b">1 < 2</p>': "1 < 2",
    "<header>Site</header><nav>Home</nav><p>Text</p><aside>More</aside><footer>(c)": "Text",
    "<p>Teaser<article><header><h1>Title</h1></header><p>Text</article>": "Title\nText",
    '<article>Text<div class="ad">Buy</div><form>Email</form></article>': "Text",
    '<p>Text<section id="comments"><article>First!</article></section>': "Text",
    '<p>Text<span hidden>no</span><p style="display: none">no': "Text",
    '<ul><li><a href="/">Home</a><li>Milk <a href="/">and</a> eggs</ul>': "Milk and eggs",
    "<form><main><p>Text</main></form>": "Text",
    "<article><p>Cut off in a <a href='": "Cut off in a",
    "</div></p>Text<script>never closed": "Text",
    '<div class="right-sidebar"><article>The story<div class="ad">Buy</div></article>': "The story",
    '<article class="post comments-open"><h1>Title</h1>Story<p class="comment">No': "Title\nStory",
    "<form><nav>Home</nav><div>Text</div></form>": "Text",
    '<article><h2 id="related-work">Work</h2><section id="social-policy">Policy': "Work\nPolicy",
    '<article>Text<div id="related-posts">More</div></article>': "Text",
    '<pre>x = 1 <span class="hljs-comment"># one</span></pre>': "x = 1 # one",
    "<p>A long story of its own<article>Teaser</article>": "A long story of its own\nTeaser",
    '<nav><div class="menu">Nothing but a menu</div></nav>': "",
}
HTML_FRAGMENTS = [
    *"<>/&#;='\" a1",
    "<p",
    "</p>",
    "<!--",
    "<script",
    "<li>",
    "<nav>",
    "<article>",
    "\0",
]


def extract_by_markup(html: str) -> str:
    lines = html_text.extract_page_lines(html)
    return "\n".join(text for text, zone in lines if zone >= html_text.UNMARKED)


def make_unmarked_page(site: str, article: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        f"Welcome to {site}",
        "Open daily",
        *article.split("\n"),
        f"Made by {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(("html", "text"), MARKUP_CASES.items())
def test_splits_blocks_decodes_entities_and_drops_marked_boilerplate(html, text):
    assert extract_by_markup(html) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_markup_yields_nonempty_normalized_lines(html):
    assert all(
        text and text == " ".join(text.split())
        for text, _ in html_text.extract_page_lines(html)
    )


def test_parses_deeply_nested_and_unterminated_markup():
    assert extract_by_markup("<div><b>x" * 30_000) == "\n".join("x" * 30_000)
    assert extract_by_markup("a&#" + "9" * 10_000 + ";" + "<a b='" * 30_000).startswith(
        "a"
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_find_lcs_indices_returns_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = html_text.find_lcs_indices(left, list(right))
    right_iter = iter(right)
    assert len(set(indices)) == len(indices) == lcs_length(0, 0)
    assert all(left[idx] in right_iter for idx in indices)


@pytest.mark.parametrize("pages_per_run", [6, 256])
def test_removes_template_per_host_and_section(spark, pages_per_run):
    sections = ["a.test/news"] * 40 + ["a.test/shop"] * 9 + ["b.test/news"] * 2
    articles = [generate_text(n, 40) for n in range(len(sections))]
    # A duplicate at another URL shares every line with its neighbour but must keep its article.
    articles[11] = articles[10]
    rows = [
        (n, f"https://{site}/{n:03d}", make_unmarked_page(site, articles[n]))
        for n, site in enumerate(sections)
    ]
    texts_df = html_text.extract_main_text(
        make_table_df(spark, "pages", rows), pages_per_run=pages_per_run
    )
    assert collect_tuples(texts_df, "page_id", "text") == list(enumerate(articles))


def test_removes_shared_article_lines_only_at_fixed_positions(spark):
    rows, articles = [], []
    for n in range(8):
        lines = generate_text(n, 100 + 20 * n).split("\n")
        lines.insert(n, "Thank you.")
        articles.append("\n".join(lines))
        blocks = "<p>".join(["", "From our desk", *lines, "Tell a friend"])
        rows.append((n, f"https://a.test/{n}", f"<article>{blocks}</article>"))
    texts_df = html_text.extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_tuples(texts_df, "page_id", "text") == list(enumerate(articles))


@pytest.mark.parametrize("pages_per_run", [6, 256])
def test_removes_template_from_heavily_duplicated_page(spark, pages_per_run):
    articles = {f"3?ref={n}": generate_text(3, 40) for n in range(600)}
    articles |= {str(n): generate_text(n, 40) for n in range(8)}
    rows = [
        (
            n,
            f"https://a.test/{path}",
            f"<nav>Visit {n}</nav>{make_unmarked_page('us', article)}",
        )
        for n, (path, article) in enumerate(articles.items())
    ]
    texts_df = html_text.extract_main_text(
        make_table_df(spark, "pages", rows), pages_per_run=pages_per_run
    )
    assert collect_tuples(texts_df, "page_id", "text") == list(
        enumerate(articles.values())
    )


def test_skips_article_revisions_when_selecting_comparison_pages(spark):
    articles = {f"0?v={n}": f"{generate_text(0, 100)}\nRevision {n}" for n in range(5)}
    articles |= {str(n): generate_text(n, 100) for n in range(1, 8)}
    rows = []
    for n, (path, article) in enumerate(articles.items()):
        blocks = "<p>".join(
            ["", "From our desk", *article.split("\n"), "Tell a friend"]
        )
        rows.append((n, f"https://a.test/{path}", f"<article>{blocks}</article>"))
    texts_df = html_text.extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_tuples(texts_df, "page_id", "text") == list(
        enumerate(articles.values())
    )


def test_near_duplicates_keep_article_regardless_of_run_size(spark):
    article, rows = generate_text(0, 200), []
    for tag, n_versions in product(["main", "div"], [2, 7, 300]):
        site = f"{tag}{n_versions}.test"
        for n in range(n_versions):
            blocks = "<p>".join(["", *article.split("\n"), f"Viewed {n} times"])
            html = f"Open daily<{tag}>{blocks}</{tag}>"
            rows.append((len(rows), f"https://{site}/a?v={n}", html))
        rows += [
            (
                None,
                f"https://{site}/b{n}",
                make_unmarked_page(site, generate_text(n, 40)),
            )
            for n in (1, 2)
        ]
    pages_df = make_table_df(spark, "pages", rows)
    actual = collect_tuples(html_text.extract_main_text(pages_df))
    assert all(
        f"{article}\nViewed" in text
        for page_id, _, text in actual
        if page_id is not None
    )
    single_host_df = html_text.extract_main_text(
        pages_df.filter("url LIKE '%div300%'"), pages_per_run=5
    )
    assert collect_tuples(single_host_df) == [
        row for row in actual if "div300" in row[1]
    ]


def expected_page_text(site: dict[str, tuple[str, ...]], lines: tuple[str, ...]) -> str:
    """Compute a page's main text by brute force.

    Assumes lines are unique within a page and ordered consistently across the site, so the
    longest common subsequence of two pages is the intersection of their lines.
    """

    def count_chars(line_set: set[str]) -> int:
        return sum(map(len, line_set))

    canonical_paths = {site[path]: path for path in sorted(site, reverse=True)}
    paths = sorted(canonical_paths.values())
    page_lines = set(lines)
    page_idx = paths.index(canonical_paths[lines])
    neighbours = [
        n
        for n in range(len(paths))
        if 0 < abs(n - page_idx) <= html_text.NEIGHBOUR_WINDOW
    ]
    neighbours.sort(
        key=lambda n: (
            -len(commonprefix([paths[page_idx], paths[n]])),
            abs(n - page_idx),
            n,
        )
    )
    prose = {line for line in page_lines if len(line) >= html_text.MIN_PROSE_CHARS}
    overlaps = [page_lines.intersection(site[paths[n]]) for n in neighbours]
    overlaps = [
        shared
        for shared in overlaps
        if shared != page_lines
        and 2 * count_chars(shared & prose) <= count_chars(prose)
    ]
    page_specific = page_lines - page_lines.intersection(
        *overlaps[: html_text.COMPARISON_PAGES]
    )
    comparisons = [
        shared
        for shared in overlaps
        if 2 * count_chars(shared & page_specific) <= count_chars(page_specific)
    ]
    comparisons = comparisons[: html_text.COMPARISON_PAGES]
    votes = {line: sum(line in shared for shared in comparisons) for line in lines}
    return "\n".join(
        line for line, n in votes.items() if n == 0 or 3 * n < len(comparisons)
    )


def test_page_pairing_and_template_removal_match_brute_force(spark):
    rng = random.Random(5)

    def generate_page(section: str) -> tuple[str, ...]:
        menu = [f"Menu {section} {n}" for n in range(4) if rng.random() < 0.5]
        article = generate_text(rng.randrange(25), 30).split("\n")
        return ("Welcome", *menu, *article, f"Seen {rng.randrange(3)} times")

    sites = {
        host: {
            f"/{s}/{rng.randrange(500)}": generate_page(s)
            for s in rng.choices("abc", k=n_pages)
        }
        for host, n_pages in [("lone.test", 1), ("small.test", 4), ("large.test", 150)]
    }
    sites["large.test"] |= {
        f"/b/copy{n}": min(sites["large.test"].values()) for n in range(9)
    }
    pages, expected = [], {}
    for host, site in sites.items():
        for path, lines in site.items():
            url = f"https://{host}{path}"
            pages.append(
                (len(pages), url, "".join(f"<div>{line}</div>" for line in lines))
            )
            expected[url] = expected_page_text(site, lines)

    texts_df = html_text.extract_main_text(
        make_table_df(spark, "pages", pages), pages_per_run=16
    )
    assert dict(collect_tuples(texts_df, "url", "text")) == expected
    assert 0 < sum("Menu" in text for text in expected.values()) < len(expected) / 2


def test_fully_removes_very_large_template(spark):
    template = "".join(f"<p>entry {n}" for n in range(100_000))
    rows = [(n, f"https://a.test/{n}", f"<p>Story {n}{template}") for n in range(3)]
    texts_df = html_text.extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_tuples(texts_df, "text") == [(f"Story {n}",) for n in range(3)]


def test_returns_one_row_per_page_for_edge_cases(spark):
    long_article = generate_text(1, 100_000)
    rows = [(1, "https://a.test/same", "<p>Same")] * 60 + [
        (None, None, None),
        (2, "https://a.test/null", None),
        (3, "no host", "<nav>Menu</nav>Text"),
        (4, "https://alone.test", make_unmarked_page("us", "Text")),
        (5, "https://a.test/long", long_article.replace("\n", "<p>")),
    ]
    texts_df = html_text.extract_main_text(
        with_clashing_columns(make_table_df(spark, "pages", rows))
    )
    assert collect_tuples(texts_df, "page_id", "text") == [
        (None, ""),
        *[(1, "Same")] * 60,
        (2, ""),
        (3, "Text"),
        (4, "Welcome to us\nOpen daily\nText\nMade by us"),
        (5, long_article),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_tuples(html_text.page_texts(spark, write_tables(tmp_path))) == []


def test_extracts_exact_article_text_from_realistic_pages(spark, data_root):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    data_dir = data_root / "sf0.1"
    pages = read_rows(data_dir / "pages.parquet")
    assert collect_tuples(html_text.page_texts(spark, str(data_dir))) == sorted(
        map(build_expected_row, pages)
    )
