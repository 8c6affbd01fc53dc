"""Tests for SimHash fingerprints, bit-sliced comparison and clustering against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from leadlake.llm import simhash
from leadlake.session import create_local_df
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    ascii_lower,
    generate_text,
    make_table_df,
    with_clashing_columns,
)
from tests.support import collect_tuples

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[idx : idx + 3]).encode(), 42)
        for idx in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & UINT64_MASK).bit_count()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def generate_nearby_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct int64 fingerprints by flipping up to six bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        if (candidate := rng.choice(fingerprints) ^ flip_mask) not in fingerprints:
            fingerprints.append(candidate)
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_counters_find_pairs_within_hamming_radius(radius):
    bucket_sizes = [1, 63, 2, 130, 64, 1, 39]
    fingerprints = generate_nearby_fingerprints(sum(bucket_sizes), radius)
    bucket_ids = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    left, right = simhash.find_similar_pairs(
        np.array(fingerprints), np.array(bucket_sizes), radius
    )
    assert sorted(zip(left.tolist(), right.tolist())) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if bucket_ids[a] == bucket_ids[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_nearby_fingerprints(900, seed=1)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(
        simhash.build_similarity_edges(fingerprints_df, max_distance=2, bucket_size=4)
    )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert len(similar_pairs) > 200
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_corpus_components_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in read_documents(corpus)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert collect_tuples(simhash.simhash_components(spark, corpus)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in reference_components(
            fingerprints, similar_pairs
        ).items()
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    article = generate_text(1, 5_000)
    near_duplicates = [(n, article + " again" * (n % 2)) for n in range(1_000, 1_100)]
    unique_docs = [(n, generate_text(n, 30)) for n in range(100, 300)]
    docs_df = with_clashing_columns(
        make_table_df(
            spark, "documents", near_duplicates + unique_docs + DUPLICATE_ID_DOCS
        )
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = collect_tuples(deduped_df, "doc_id", "text")
    assert len(actual) == len(set(actual))
    assert set(actual) == {near_duplicates[0], *unique_docs, *DUPLICATE_ID_DOCS}


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="shingle_words"):
        simhash.find_near_duplicates(
            make_table_df(spark, "documents", []), shingle_words=0
        )
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_similarity_edges(
            spark.range(0).toDF("fingerprint"), max_distance=-1
        )
