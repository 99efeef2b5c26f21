"""Test SimHash fingerprints, BK-trees and connected components against brute-force all-pairs comparison."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from attrition.llm import queries
from attrition.llm.bk_tree import BKTree
from attrition.llm.components import connected_components
from attrition.llm.simhash import SimHashDedup, build_table_masks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    to_multiset,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_distance(values, max_distance=3):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for component in find_connected_components(
        find_pairs_within_distance({value for _, value in fingerprints})
    ):
        members = [member for member in fingerprints if member[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


def make_near_duplicate_fingerprints(
    seed: int, count: int, bits: int = 64
) -> list[int]:
    """Generate signed fingerprints by repeatedly flipping a few of the lowest `bits` bits of an earlier value."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < count:
        flipped_bits = rng.sample(range(bits), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()


@given(st.text("aBÉ \t\n\x0b\x0c\r\x1c\x85 ", max_size=30), st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_size):
    assert SimHashDedup(shingle_size).fingerprint(
        text.encode()
    ) % 2**64 == fingerprint(text, shingle_size)


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 1000), st.sampled_from([0, 3, 10, 64]))
def test_bk_tree_search_matches_brute_force(seed, radius):
    values = np.array([0, -1, *make_near_duplicate_fingerprints(seed, 80)])
    tree = BKTree.from_bytes(BKTree.build(values).to_bytes())
    query_indices, nodes = tree.search(values, radius)
    actual = zip(
        values[query_indices].tolist(), tree.fingerprints.view(np.int64)[nodes].tolist()
    )
    assert sorted(actual) == sorted(find_pairs_within_distance(values.tolist(), radius))


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    tree = BKTree.build(np.array(make_near_duplicate_fingerprints(1, 500)))
    parents, distances = np.divmod(tree.edges[1:], 65)
    assert (
        np.bitwise_count(tree.fingerprints[1:] ^ tree.fingerprints[parents])
        == distances
    ).all()
    assert (np.diff(tree.edges) > 0).all()


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([10, 10**9, 10**11]))
def test_near_duplicates_share_a_key_in_at_least_one_table(flipped_bits, count):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in build_table_masks(3, count)
    )


@pytest.mark.parametrize("bits", [64, 20])
def test_skewed_shards_preserve_connected_components(frame, as_if_large, bits):
    values = make_near_duplicate_fingerprints(2, 400, bits)
    edges = SimHashDedup(tree_size=16).links(
        frame("fingerprint BIGINT", [(value,) for value in values])
    )
    assert find_connected_components(edges.collect()) == find_connected_components(
        pair for pair in find_pairs_within_distance(values) if pair[0] != pair[1]
    )
    assert "Broadcast" not in get_executed_plan(edges)


def test_dense_near_duplicates_avoid_all_pairs_comparison(frame, as_if_large):
    # These synthetic fingerprints differ only in their top 18 bits, so they hash to one shard in two of three tables.
    values = [
        value << 46 for value in random.Random(4).sample(range(-(2**17), 2**17), 1000)
    ]
    dedup = SimHashDedup(max_distance=2, tree_size=4)
    fingerprints = frame("fingerprint BIGINT", zip(values))
    expected = find_connected_components(
        pair for pair in find_pairs_within_distance(values, 2) if pair[0] != pair[1]
    )
    assert (
        find_connected_components(dedup.links(fingerprints).collect()) == expected
        and len(expected) > 20
    )
    searches = dedup.searches(fingerprints).collect()
    num_candidate_pairs = sum(
        len(members) * len(BKTree.from_bytes(tree).fingerprints)
        for members, tree in searches
    )
    assert num_candidate_pairs < 0.2 * len(values) ** 2


def test_trees_are_broadcast_below_threshold(frame):
    edges = SimHashDedup().links(frame("fingerprint BIGINT", [(1,), (3,), (-256,)]))
    assert "BroadcastHashJoin" in get_executed_plan(
        edges
    ) and find_connected_components(edges.collect()) == {frozenset({1, 3})}


def test_connected_components_of_chain_star_and_pair(frame):
    edges = [
        *pairwise(range(301)),
        *((1000, node) for node in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
    ]
    roots = connected_components(frame("a BIGINT, b BIGINT", edges)).collect()
    assert (
        len(roots) == 603
        and find_connected_components(roots) == find_connected_components(edges)
        and len({root for _, root in roots}) == 3
    )


def test_edge_case_rows_match_brute_force(awkward, awkward_rows, as_if_large):
    documents = with_conflicting_columns(awkward)
    expected = list(brute_force_dedup(awkward_rows))
    actual = SimHashDedup().components(documents).collect()
    assert to_multiset(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == to_multiset(expected)

    deduplicated_rows = SimHashDedup().apply(documents).collect()
    representatives = {
        (doc_id, value) for doc_id, value, component in expected if doc_id == component
    }
    assert to_multiset(row[:1] for row in deduplicated_rows) == to_multiset(
        row[:1] for row in representatives
    )
    assert all(
        (row.doc_id, row.text) in awkward_rows and row[2:] == CONFLICTING_COLUMNS
        for row in deduplicated_rows
    )


def test_handles_empty_table(frame):
    assert SimHashDedup().components(frame(DOCUMENT_SCHEMA, [])).collect() == []
    assert SimHashDedup().apply(frame(DOCUMENT_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir, given_rows):
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_dedup(given_rows)
    ]
    assert to_multiset(
        queries.simhash_components(spark, tiny_dir).collect()
    ) == to_multiset(expected)
