"""Extract the main text of web pages by diffing each page against pages with similar URLs.

Pages on the same host with similar paths share a template, so their common lines are boilerplate.
Each page is split into lines, one per text block. The line hashes are sorted by host and path, each
page is aligned with its neighbours by longest common subsequence (LCS), and shared lines are
removed. The sorted pages are processed in small batches, so a host can be of any size, and the text
itself is shuffled at most once, to join it with its deletions. Pages with identical content are
deduplicated per host before sorting, so duplicates cannot fill a page's neighbour window.

Diffing misses boilerplate that varies between pages, such as reader comments and rotating adverts,
and needs a second page from the host. Lines that the markup identifies as boilerplate are therefore
removed as well. Neither method removes a section that holds most of a page's main text.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import chain, filterfalse, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.binding import let
from leadlake.llm.arrays import BATCH_BYTES
from leadlake.operators.joins import join_skewed
from leadlake.operators.ranking import add_row_numbers
from leadlake.session import StagedDataset, stage

COMPARISON_PAGES = 6
# Articles can share a line by chance, so removal needs at least this many pages, all matching.
ARTICLE_COMPARISON_PAGES = 4
# Number of distinct pages on each side, in path order, to search for comparison pages.
NEIGHBOUR_WINDOW = 24
PAGES_PER_BATCH = 256
# Minimum length for a line to count as prose when the markup does not identify it as main text.
MIN_PROSE_CHARS = 20

# Page zone of a line, inferred from the markup. FURNITURE is boilerplate such as navigation.
HIDDEN, FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(6)

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe""".split()
)
# Generic layout keywords that say nothing about an element's content.
LAYOUT_KEYWORDS = frozenset(
    "area bar block box buttons container links list posts section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | [!?][^>]*+>?
          | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
          | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def _has_boilerplate_name(attributes: dict[str, str], parent_zone: int) -> bool:
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").split():
            words = re.findall("[a-z]+", name) or [""]
            describes_layout = words[0] in ("has", "no", "with", "tag", "category")
            # Inside the main text, an id such as "related-work" is a generated heading anchor.
            content_words = set(words) - BOILERPLATE_KEYWORDS - LAYOUT_KEYWORDS
            is_anchor = key == "id" and parent_zone >= MAIN and content_words
            if BOILERPLATE_KEYWORDS & {words[0], words[-1]} and not (
                describes_layout or is_anchor
            ):
                return True
    return False


def _classify_zone(
    tag: str, attribute_text: str, parent_zone: int, skip_heuristics: bool
) -> tuple[int, bool]:
    """Return the zone of an element's content and whether a name or form heuristic assigned it.

    ``skip_heuristics`` disables both heuristics for the element.
    """
    if parent_zone == HIDDEN or tag in HIDDEN_TAGS:
        return HIDDEN, False
    attributes = {}
    if attribute_text and tag not in ("html", "body"):
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        attributes = {name: "".join(value) for name, *value in matches}
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return HIDDEN, False
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN), False
    if tag in BOILERPLATE_TAGS or (tag == "header" and parent_zone == UNMARKED):
        return FURNITURE, False
    if not skip_heuristics and tag not in HEADING_TAGS:
        if attributes and _has_boilerplate_name(attributes, parent_zone):
            return (FURNITURE, True) if tag in BLOCK_TAGS else (HIDDEN, False)
        if tag == "form":
            return FORM, True
    return (
        ARTICLE if tag == "article" and parent_zone != FURNITURE else parent_zone
    ), False


class _Line(NamedTuple):
    text: str
    zone: int
    is_title: bool
    # ID of the nearest enclosing element heuristically flagged as boilerplate; 0 if there is none.
    guess: int


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return ``(text, zone)`` for each visible text block, in order. Accepts malformed HTML."""
    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    lines, n_articles, flagged_parents = _parse_lines(parts, set())
    if exempt_ids := _find_main_text_containers(lines, flagged_parents):
        lines, n_articles, _ = _parse_lines(parts, exempt_ids)

    def count_chars(zone: int) -> int:
        return sum(len(line.text) for line in lines if line.zone == zone)

    # Multiple articles, or a short one without the title, are teasers rather than the main text.
    has_title = any(line.is_title and line.zone == ARTICLE for line in lines)
    has_main_article = n_articles == 1 and (
        has_title or 2 * count_chars(ARTICLE) > count_chars(UNMARKED)
    )
    default_zone = FURNITURE if has_main_article or count_chars(MAIN) else UNMARKED
    return [
        (text, default_zone if zone == UNMARKED else zone) for text, zone, *_ in lines
    ]


def _find_main_text_containers(
    lines: list[_Line], flagged_parents: dict[int, int]
) -> set[int]:
    """Return the IDs of elements that were flagged as boilerplate but hold most of the text."""
    chars_by_element = Counter()
    for line in lines:
        if line.guess:
            chars_by_element[line.guess] += len(line.text)
    if not chars_by_element or any(line.zone == ARTICLE for line in lines):
        return set()
    ((flagged_id, flagged_chars),) = chars_by_element.most_common(1)
    content_chars = sum(len(line.text) for line in lines if line.zone >= UNMARKED)
    has_title = any(line.is_title and line.guess == flagged_id for line in lines)
    container_ids = set()
    while flagged_id and flagged_chars > content_chars * (1 if has_title else 10):
        container_ids.add(flagged_id)
        flagged_id = flagged_parents[flagged_id]
    return container_ids


def _parse_lines(
    parts: list, exempt_ids: set[int]
) -> tuple[list[_Line], int, dict[int, int]]:
    """Parse tokenized HTML into lines, an article count and a parent map of flagged elements."""
    lines: list[_Line] = []
    text_buffer: list[str] = []
    # Open elements as (tag, zone, depth of the nearest block including itself, flagged element ID).
    stack = [("", UNMARKED, 0, 0)]
    n_open: Counter[str] = Counter()
    n_articles, only_links, flagged_parents = 0, True, {}

    def flush_line() -> None:
        nonlocal only_links
        if text := " ".join("".join(text_buffer).split()):
            block_tag, zone, _, flagged_id = stack[stack[-1][2]]
            if only_links and zone != ARTICLE and block_tag != "h1":
                zone, flagged_id = FURNITURE, 0
            lines.append(_Line(text, zone, block_tag == "h1", flagged_id))
        text_buffer.clear()
        only_links = True

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if text_buffer and stack[-1][0] in BLOCK_TAGS:
                flush_line()
            closed_tag = stack.pop()[0]
            n_open[closed_tag] -= 1

    elements = zip(parts[::5], parts[2::5], parts[3::5], parts[4::5])
    for element_id, (text, is_end_tag, tag, attributes) in enumerate(elements, start=1):
        if text and stack[-1][1] != HIDDEN:
            text_buffer.append(_decode_references(text) if "&" in text else text)
            only_links = only_links and (
                n_open["a"] > 0 or not any(map(str.isalnum, text))
            )
        if tag is None:
            continue
        tag = tag.lower()
        is_block = tag in BLOCK_TAGS
        if is_block and text_buffer and stack[-1][1] != HIDDEN:
            flush_line()
        if is_end_tag:
            if n_open[tag]:
                close_element(tag)
            continue
        while tag in IMPLICITLY_CLOSED_BY.get(block_tag := stack[stack[-1][2]][0], ()):
            close_element(block_tag)
        if tag not in VOID_TAGS and (is_block or not attributes.endswith("/")):
            _, parent_zone, block_depth, flagged_id = stack[-1]
            skip_heuristics = (
                element_id in exempt_ids or n_open["pre"] > 0 or n_open["code"] > 0
            )
            zone, is_flagged = _classify_zone(
                tag, attributes, parent_zone, skip_heuristics
            )
            if is_flagged and parent_zone == FURNITURE and not flagged_id:
                zone = FURNITURE
            elif is_flagged:
                flagged_parents[element_id], flagged_id, zone = (
                    flagged_id,
                    element_id,
                    min(zone, parent_zone),
                )
            elif zone != parent_zone or tag in BOILERPLATE_TAGS:
                flagged_id = 0
            n_articles += zone == ARTICLE and parent_zone != ARTICLE
            stack.append(
                (tag, zone, len(stack) if is_block else block_depth, flagged_id)
            )
            n_open[tag] += 1
    flush_line()
    return lines, n_articles, flagged_parents


def _decode_references(text: str) -> str:
    # Python rejects integers with thousands of digits, and no code point needs more than seven.
    return unescape(
        re.sub(r"(?<=&#)0*+(\d{1,8})\d*+|(?<=&#)0{9,}", lambda m: m[1] or "0", text)
    )


def find_lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (Hirschberg's algorithm)."""

    def compute_lcs_lengths(rows: list[int], columns: list[int]) -> np.ndarray:
        """Return the LCS length of ``left`` at indices ``rows`` and each prefix of ``columns``."""
        values = np.array(columns)
        lengths = np.zeros(len(columns) + 1, np.int64)
        for idx in rows:
            lengths[1:] = np.maximum(lengths[1:], lengths[:-1] + (values == left[idx]))
            np.maximum.accumulate(lengths, out=lengths)
        return lengths

    lcs_indices = []
    stack = [(list(range(len(left))), right)]
    while stack:
        indices, right_hashes = stack.pop()
        # Dropping unshared lines and trimming the common prefix and suffix resolves most pairs.
        common = {left[idx] for idx in indices}.intersection(right_hashes)
        indices = [idx for idx in indices if left[idx] in common]
        right_hashes = [line_hash for line_hash in right_hashes if line_hash in common]
        for _ in ("end", "start"):
            while indices and right_hashes and left[indices[-1]] == right_hashes[-1]:
                lcs_indices.append(indices.pop())
                right_hashes.pop()
            indices.reverse()
            right_hashes.reverse()
        if len(indices) == 1 and left[indices[0]] in right_hashes:
            lcs_indices += indices
        elif len(indices) > 1 and right_hashes:
            upper = indices[: len(indices) // 2]
            lower = indices[len(indices) // 2 :]
            split = np.argmax(
                compute_lcs_lengths(upper, right_hashes)
                + compute_lcs_lengths(lower[::-1], right_hashes[::-1])[::-1]
            )
            stack += [(upper, right_hashes[:split]), (lower, right_hashes[split:])]
    return sorted(lcs_indices)


class PageSignature(NamedTuple):
    """A page's host and path, with the hash, length and zone of each line."""

    host: str
    path: str
    hashes: list[int]
    sizes: list[int]
    zones: list[int]


def content_digest(lines: list[tuple[str, int]]) -> bytes:
    """Return a digest of the content lines and their zones, ignoring boilerplate."""
    content = "\n".join(f"{zone}{text}" for text, zone in lines if zone >= UNMARKED)
    return xxhash.xxh3_128_digest(content.encode())


def iter_nearest_pages(
    signatures: list[PageSignature], page_idx: int
) -> Iterator[PageSignature]:
    """Yield a page's neighbours on the same host, longest common path prefix first.

    The signatures are sorted by host and path, so the common prefix never grows with distance.
    """
    page = signatures[page_idx]

    def iter_sort_keys(indices: range) -> Iterator[tuple[int, int, int]]:
        for idx in indices:
            if signatures[idx].host != page.host:
                return
            yield -len(commonprefix([page.path, signatures[idx].path])), abs(
                idx - page_idx
            ), idx

    before = range(page_idx - 1, -1, -1)
    after = range(page_idx + 1, len(signatures))
    for *_, idx in heapq.merge(
        iter_sort_keys(before[:NEIGHBOUR_WINDOW]),
        iter_sort_keys(after[:NEIGHBOUR_WINDOW]),
    ):
        yield signatures[idx]


def find_template_lines(
    page: PageSignature, neighbours: Iterable[PageSignature], max_comparisons: int
) -> list[int]:
    """Return the line numbers of a page's template lines, counting content lines only.

    ``neighbours`` must be ordered nearest first. Near-duplicates are skipped: pages that contain
    most of this page's main text, or most of the text that its nearest neighbours do not all share.
    Template lines have fixed positions, so a line in an ``<article>`` is removed only if every
    comparison page has it at the same offset from the start of its article, or from the end.
    """
    content_indices = [idx for idx, zone in enumerate(page.zones) if zone >= UNMARKED]
    if not content_indices:
        return []

    def count_chars(indices: set[int]) -> int:
        return sum(page.sizes[idx] for idx in indices)

    marked = {idx for idx in content_indices if page.zones[idx] > UNMARKED}
    body = marked | {
        idx for idx in content_indices if page.sizes[idx] >= MIN_PROSE_CHARS
    }

    def is_near_duplicate(other: PageSignature) -> bool:
        other_hashes = set(other.hashes)
        return 2 * count_chars(
            {idx for idx in body if page.hashes[idx] in other_hashes}
        ) > count_chars(body)

    # Alignment is expensive, so extra neighbours are aligned lazily, only to replace a duplicate.
    candidates = filterfalse(is_near_duplicate, neighbours)
    alignments = (
        (other, set(find_lcs_indices(page.hashes, other.hashes)))
        for other in candidates
    )
    differing = (
        (other, shared)
        for other, shared in alignments
        if not shared.issuperset(content_indices)
    )
    nearest = list(islice(differing, max_comparisons))
    if not nearest:
        return []
    page_specific = set(content_indices) - set.intersection(
        *(shared for _, shared in nearest)
    )
    eligible = (
        (other, shared)
        for other, shared in chain(nearest, differing)
        if 2 * count_chars(shared & page_specific) <= count_chars(page_specific)
    )
    aligned = list(islice(eligible, max_comparisons))
    match_counts = Counter(idx for _, shared in aligned for idx in shared)
    article_indices = {idx for idx in content_indices if page.zones[idx] == ARTICLE}
    template_indices = {
        idx for idx, n in match_counts.items() if 3 * n >= len(aligned)
    } - article_indices
    if len(aligned) >= ARTICLE_COMPARISON_PAGES:
        other_articles = [
            [
                line_hash
                for line_hash, zone in zip(other.hashes, other.zones)
                if zone == ARTICLE
            ]
            for other, _ in aligned
        ]
        shared_by_all = {
            idx
            for step in (1, -1)
            for idx, *line_hashes in zip(
                sorted(article_indices)[::step],
                *(other[::step] for other in other_articles),
            )
            if match_counts[idx] == len(aligned)
            and set(line_hashes) == {page.hashes[idx]}
        }
        # If these lines make up most of the article, the comparison pages are all near-duplicates.
        if 2 * count_chars(shared_by_all) < count_chars(article_indices):
            template_indices |= shared_by_all
    return [
        line_no
        for line_no, idx in enumerate(content_indices)
        if idx in template_indices
    ]


def extract_main_text(
    pages: DataFrame,
    partners: int = COMPARISON_PAGES,
    pages_per_run: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``).

    The text has one line per block, with character references decoded and whitespace collapsed,
    and is never truncated. It is empty if the HTML is null or no content remains. Empty input
    produces no rows.

    Each page is compared with up to ``partners`` neighbours, excluding near-duplicates and ranked
    by longest common path prefix. Ties go to the closer page in path order, then the earlier one.
    A page with no comparison pages is filtered by its markup alone. Pages on a host with identical
    content, including duplicate rows, count as one page at the first of their paths. The result is
    independent of other hosts, ``pages_per_run``, IDs and other columns.
    """
    if min(partners, pages_per_run) < 1:
        raise ValueError("partners and pages_per_run must be at least 1")

    def parse_pages(html_batch: pa.Array):
        raw = html_batch.cast(pa.binary()).fill_null(b"")
        return (
            extract_page_lines(html.as_py().decode(errors="replace")) for html in raw
        )

    @F.arrow_udf(
        "digest binary, hashes array<long>, sizes array<int>, zones array<byte>"
    )
    def compute_signature(html_batch: pa.Array) -> pa.Array:
        rows = [
            (
                content_digest(lines),
                [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines],
                [len(text) for text, _ in lines],
                [zone for _, zone in lines],
            )
            for lines in parse_pages(html_batch)
        ]
        types = {"hashes": pa.int64(), "sizes": pa.int32(), "zones": pa.int8()}
        line_fields = {name: pa.list_(dtype) for name, dtype in types.items()}
        return pa.array(rows, pa.struct({"digest": pa.binary(), **line_fields}))

    @F.arrow_udf("digest binary, text string")
    def extract_content(html_batch: pa.Array) -> pa.Array:
        rows = [
            (
                content_digest(lines),
                "\n".join(text for text, zone in lines if zone >= UNMARKED),
            )
            for lines in parse_pages(html_batch)
        ]
        return pa.array(rows, pa.struct({"digest": pa.binary(), "text": pa.string()}))

    def find_deletions(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        signatures = list(
            map(
                PageSignature,
                *(batch[name].to_pylist() for name in PageSignature._fields),
            )
        )
        changed_indices, deletions = [], []
        for idx in np.flatnonzero(batch["is_own"]).tolist():
            if lines := find_template_lines(
                signatures[idx], iter_nearest_pages(signatures, idx), partners
            ):
                changed_indices.append(idx)
                deletions.append(lines)
        keys = batch["page"].take(pa.array(changed_indices, pa.int64()))
        keys = keys.cast(pa.struct({"host": pa.int64(), "digest": pa.binary()}))
        return pa.table(
            {"page": keys, "deleted": pa.array(deletions, pa.list_(pa.int32()))}
        )

    page_key = F.struct(F.xxhash64("host").alias("host"), "digest").alias("page")
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1)
    signatures = (
        pages.filter(host != "")
        .select(
            host.alias("host"),
            path.alias("path"),
            compute_signature("html").alias("lines"),
        )
        .select("host", "path", "lines.*")
        .groupBy("host", "digest")
        .agg(F.min(F.struct("path", "hashes", "sizes", "zones")).alias("first"))
        .select(page_key, "host", "first.*")
    )

    # Pages near a batch boundary are replicated to the adjacent batch, for use as neighbours only.
    ranked = add_row_numbers(signatures, ["host", "path", "page"], "rank")
    first_batch, primary_batch, last_batch = (
        F.floor((F.col("rank") + direction * NEIGHBOUR_WINDOW) / pages_per_run)
        for direction in (-1, 0, 1)
    )
    deletions = stage(
        ranked.withColumn("run", F.explode(F.sequence(first_batch, last_batch)))
        .withColumn("is_own", F.col("run") == primary_batch)
        .groupBy("run")
        .applyInArrow(
            find_deletions,
            "page struct<host: long, digest: binary>, deleted array<int>",
        )
    )
    # Deletions per page are unbounded, so base the broadcast decision on lines rather than rows.
    (n_deleted,) = deletions.measure(F.sum(F.size("deleted")))
    deletions = StagedDataset(deletions.rows, n_deleted or 0)

    def drop_deleted_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
        )
        return F.array_join(F.transform(retained_indices, lambda idx: lines[idx]), "\n")

    texts = (
        pages.select(
            "page_id",
            "url",
            host.alias("host"),
            extract_content("html").alias("content"),
        )
        .select("page_id", "url", "host", "content.*")
        .select("page_id", "url", page_key, "text")
    )
    if not deletions.is_small:
        # The skew join reads its input twice, and staging is cheaper than parsing the HTML again.
        texts = stage(texts).rows
    cleaned_text = let(F.split("text", "\n"), drop_deleted_lines)
    text = F.when(F.col("deleted").isNull(), F.col("text")).otherwise(cleaned_text)
    joined = join_skewed(texts, deletions, "page", ["page_id"], "left")
    return joined.select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
