"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm import jobs
from cardmill.llm.bktree import BKTree
from cardmill.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    build_shard_masks,
)
from cardmill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_simhash(shingles):
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_fingerprint(text):
    tokens = words(lower_ascii(text))
    return reference_simhash(
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, bool(tokens)))
        ]
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@settings(deadline=None)
@given(
    st.sets(st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.integers(0, 8),
)
def test_bktree_radius_search_matches_brute_force(values, radius):
    queries = [0, -1, *list(values)[:10]]
    actual = BKTree.build(np.array(list(values))).search(np.array(queries), radius)
    expected = [
        (query, value)
        for query in queries
        for value in values
        if distance(query, value) <= radius
    ]
    assert sorted(zip(*actual, strict=True)) == sorted(expected)


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 1e6, 1e8, 1e12]))
def test_some_shard_mask_excludes_all_differing_bits_at_any_corpus_size(
    differing_bits, n_values
):
    masks = build_shard_masks(3, n_values)
    assert any(mask & sum(1 << bit for bit in differing_bits) == 0 for mask in masks)


@pytest.mark.parametrize("session, tree_nodes", [("spark", 256), ("strained_spark", 8)])
def test_hamming_edges_yield_same_components_as_all_pairs(request, session, tree_nodes):
    rng, values = random.Random(0), set()
    for cluster_size in [400, *[12] * 30]:
        centre = rng.getrandbits(64)
        values |= {
            (centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3))) - 2**63
            for _ in range(cluster_size)
        }
    fingerprints_df = create_local_df(
        request.getfixturevalue(session),
        [(value,) for value in values],
        "fingerprint long",
    )
    near_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 3]
    assert reference_connected_components(
        values, find_hamming_edges(fingerprints_df, 3, tree_nodes).collect()
    ) == reference_connected_components(values, near_pairs)


def test_sample_corpus_fingerprints_and_groups_match_reference(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in rows}
    near_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    ]
    assert near_pairs and sorted(
        map(tuple, jobs.find_near_duplicate_components(spark, small_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        replace_words(long_text, 5),
        (20, "a b"),
        (20, "a b"),
        (None, "A  b"),
        (None, "alone here"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "group", "hash"
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    distinct_rows = [*enumerate(rows[:9]), *rows[10:]]
    component_ids = [0, 0, 0, 3, 4, 5, 3, 7, 7, 20, 20, None]
    expected = [
        (doc_id, reference_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(
            distinct_rows, component_ids, strict=True
        )
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, 7)),
        (None, long_text),
        (8, "a b"),
        (8, "a b"),
        (None, "alone here"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copy", "first")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        8,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
