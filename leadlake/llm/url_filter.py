"""Verdicts on URLs, from a few rules on hosts and paths and a block list of any length.

Listed URLs are brought into a canonical form and entered in a blocked Bloom filter. A URL has all
its bits in one 512-bit block, one bit in each of the block's eight words, so the filter is a plain
table with a row per block and a probe is one broadcast join. Only the possible hits are shuffled,
to an exact hash join with the list that clears the false ones. All of it is built-in functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import join_skewed
from leadlake.session import stage

WORDS_PER_BLOCK = 8
# With 16 bits per listed URL, about one unlisted URL in a thousand passes the filter.
BITS_PER_URL = 16
# At most 32 MB of filter are broadcast. A longer list only lets more URLs through to the join.
MAX_BLOCKS = 1 << 19

# Query parameters that say where a visitor came from, and not which page is meant.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def normalise_url(url: Column) -> Column:
    """One spelling for the URLs that name the same page; null for a URL without a host.

    The scheme, the user, a default port, ``www.``, an index file, the fragment and tracking
    parameters are dropped. Escapes and dot segments in the path are resolved, empty segments go,
    and the parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )

    def descend(segments: Column, escaped: Column) -> Column:
        name = F.coalesce(
            F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))), escaped
        )
        return (
            F.when(name == "..", F.regexp_replace(segments, r"/[^/]*+\z", ""))
            .when(name.isin("", "."), segments)
            .otherwise(F.concat(segments, F.lit("/"), F.url_encode(name)))
        )

    resolved = F.aggregate(F.split(extract_path(url), "/"), F.lit(""), descend)
    path = F.regexp_replace(resolved, r"/index\.(html?|php)\z", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """One row per row of ``pages``: ``page_id, url, host, path, rule, listed, verdict``.

    Of the rules that fit, the longest decides, and ``block`` wins a tie. Without one, the verdict
    is ``block`` if ``block_list`` has a ``url`` with the same canonical form, else ``allow``. A URL
    that is null or has no ``://`` has an empty host and path, and is never listed. Repeats in the
    list count once, repeated pages all stay, and other columns are ignored. The size of the filter
    decides how many rows are shuffled, never the result.

    A URL of any length is judged whole. No pages give no rows, and an empty list blocks nothing.
    """
    canonical = normalise_url(F.col("url")).alias("canonical")
    listed = stage(block_list.select(canonical).distinct().dropna())
    n_blocks = math.ceil(listed.count * bits_per_url / (64 * WORDS_PER_BLOCK))
    n_blocks = min(max(n_blocks, 1), max_blocks)

    # One hash chooses the block, and each six bits of another choose the bit of one word.
    hashes = {
        "block": F.pmod(F.xxhash64("canonical"), F.lit(n_blocks)),
        "bits": F.xxhash64("canonical", F.lit(1)),
    }
    bit_in = {
        f"word_{number}": F.shiftright("bits", 6 * number).bitwiseAND(63).cast("int")
        for number in range(WORDS_PER_BLOCK)
    }
    one = F.lit(1).cast("long")
    words = [
        F.bit_or(F.call_function("shiftleft", one, bit)).alias(w)
        for w, bit in bit_in.items()
    ]
    bloom_filter = listed.rows.withColumns(hashes).groupBy("block").agg(*words)

    all_set = reduce(and_, (F.getbit(word, bit) == 1 for word, bit in bit_in.items()))
    probed = stage(
        pages.select("page_id", "url", canonical)
        .withColumns(hashes)
        .join(F.broadcast(bloom_filter), "block", "left")
        .select(
            "page_id", "url", F.when(all_set, F.col("canonical")).alias("canonical")
        )
    ).rows
    possible_hits = probed.filter(F.col("canonical").isNotNull())
    entries = listed.rows.withColumn("listed", F.lit(True))
    checked = join_skewed(
        possible_hits,
        entries,
        "canonical",
        ["page_id"],
        "left",
        strategy="shuffle_hash",
    )
    cleared = probed.filter(F.col("canonical").isNull()).withColumn(
        "listed", F.lit(False)
    )

    host, path = F.col("host"), F.col("path")
    rulings = []
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rulings.append(
            F.when(fits, F.struct(name.alias("rule"), verdict.alias("verdict")))
        )
    ruling = F.coalesce(
        *rulings, F.lit(None).cast("struct<rule: string, verdict: string>")
    )

    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return (
        checked.fillna({"listed": False})
        .unionByName(cleared)
        .withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn("ruling", ruling)
        .withColumn("verdict", F.coalesce("ruling.verdict", by_list))
        .select("page_id", "url", "host", "path", "ruling.rule", "listed", "verdict")
    )
