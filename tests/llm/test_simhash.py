"""Tests that SimHash fingerprints and groups match all-pairs comparison regardless of sharding."""

import random
import re
from functools import cache

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartlight.llm import queries
from cartlight.llm.corpus import read_documents
from cartlight.llm.simhash import (
    iter_candidate_pairs,
    drop_near_duplicates,
    build_fingerprint_edges,
    assign_shards,
    find_near_duplicate_groups,
)
from cartlight.workspace import create_small_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

pytestmark = pytest.mark.usefixtures("keyed_plans")


@cache
def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_duplicates(docs):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in docs]
    distinct_fingerprints = {bits for _, bits in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 2)
    )
    rows_with_id = sorted(pair for pair in doc_fingerprints if pair[0] is not None)
    min_id_by_component = {
        components[bits]: doc_id for doc_id, bits in reversed(rows_with_id)
    }
    return [
        (doc_id, bits, min_id_by_component.get(components[bits]))
        for doc_id, bits in doc_fingerprints
    ]


def make_clustered_fingerprints() -> set[int]:
    """Return fingerprints forming one dense cluster, a long chain, and isolated pairs."""
    rng = random.Random(3)

    def flip_bits(bits: int, num_flips: int) -> int:
        return bits ^ sum(
            1 << position for position in rng.sample(range(64), num_flips)
        )

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], 2))
    isolated = [rng.getrandbits(64) for _ in range(100)]
    cluster = [flip_bits(centre, rng.randint(1, 5)) for _ in range(500)]
    neighbours = [flip_bits(bits, rng.randint(1, 4)) for bits in isolated]
    return set(map(signed, [*cluster, *chain, *isolated, *neighbours]))


def test_corpus_near_duplicates_match_brute_force(spark, sample_shop):
    expected = brute_force_near_duplicates(rows(read_documents(spark, sample_shop)))
    expected_hex = [
        (doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in expected
    ]
    assert_same_rows(rows(queries.near_duplicates(spark, sample_shop)), expected_hex)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(2, 10_000), (2, 4), (3, 150), (0, 4)]
)
def test_sharding_preserves_connected_components(spark, distance, shard_size):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_small_df(
        spark, zip(fingerprints), "fingerprint long"
    ).coalesce(2)
    edges = rows(build_fingerprint_edges(fingerprints_df, distance, shard_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_split_to_fit_max_shard_size(spark):
    fingerprints_df = create_small_df(
        spark, zip(make_clustered_fingerprints()), "fingerprint long"
    ).coalesce(2)
    shard_sizes_df = (
        assign_shards(fingerprints_df, 2, 40).groupBy("free_bits", "fixed_bits").count()
    )
    assert shard_sizes_df.agg({"count": "max"}).first()[0] <= 40


def test_count_filter_keeps_exactly_the_pairs_sharing_at_least_six_bytes():
    fingerprints = np.array(sorted(make_clustered_fingerprints()))
    fingerprint_bytes = fingerprints.view(np.uint8).reshape(-1, 8)
    expected = np.argwhere(
        np.triu((fingerprint_bytes[:, None] == fingerprint_bytes).sum(axis=2) >= 6, 1)
    )
    single_shard = np.zeros_like(fingerprints)
    actual = np.hstack(
        [
            np.array(pairs)
            for pairs in iter_candidate_pairs(
                single_shard, ~single_shard, fingerprints, 2
            )
        ]
    )
    assert actual.T.tolist() == expected.tolist()


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_match_brute_force(odd_docs):
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id in brute_force_near_duplicates(EDGE_CASE_ROWS)
    ]
    assert_same_rows(rows(find_near_duplicate_groups(odd_docs)), expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_docs):
    near_duplicate_df = documents(
        spark, [(0, generate_text(12, 60_000) + " postscript")]
    )
    docs_df = odd_docs.unionByName(near_duplicate_df, allowMissingColumns=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(deduplicated_df.select("doc_id")),
        list(zip([-5, 0, 1, 4, 5, 6, 7, 9, 9, None])),
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
