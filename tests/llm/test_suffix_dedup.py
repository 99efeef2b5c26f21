"""Test suffix arrays against naive sorting, and substring deduplication against a dictionary of all substrings."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrition.llm import queries
from attrition.llm.suffix_array import LyndonGroups, build_suffix_array
from attrition.llm.suffix_dedup import SuffixArrayDedup
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0"])
TEXTS = st.binary(max_size=40) | st.lists(BYTE_FRAGMENTS, max_size=120).map(b"".join)


def brute_force_dedup(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ), retained_bytes


def collect_dedup_result(dedup, documents):
    rows = dedup.apply(documents).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "text",
    [
        make_random_text(1, 1500) * 2,
        "a" * 2000 + "b",
        "ba" * 1500,
        "abc" * 300 + "abd" * 300,
    ],
)
def test_suffix_array_handles_long_and_periodic_texts(text):
    data = text.encode()
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@settings(deadline=None)
@given(TEXTS)
def test_phase_one_groups_by_longest_lyndon_prefix(text):
    groups = LyndonGroups(np.frombuffer(text, np.uint8))
    groups.refine()
    ends = [
        next(
            end for end in range(start + 1, len(text) + 1) if text[end:] < text[start:]
        )
        for start in range(len(text))
    ]
    prefixes = [text[start:end] for start, end in enumerate(ends)]
    assert groups.group[:-1].tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]


def test_dedup_matches_hand_computed_example(frame):
    rows = [
        (1, "0123456789 abcdefgh"),
        (2, "x0123456789yabcdefgzabcdefgh"),
        (3, "abcdefg"),
        (0, "tttttttttt"),
    ]
    assert collect_dedup_result(
        SuffixArrayDedup(length=8), frame(DOCUMENT_SCHEMA, rows)
    ) == to_multiset(
        [
            (0, 10, (), b"tttttttttt"),
            (1, 19, (), b"0123456789 abcdefgh"),
            (2, 28, ((1, 11), (20, 28)), b"xyabcdefgz"),
            (3, 7, (), b"abcdefg"),
        ]
    )


@pytest.mark.parametrize(
    "dedup",
    [SuffixArrayDedup(), SuffixArrayDedup(block_bytes=20_000, shard_bytes=30_000)],
)
def test_edge_case_rows_match_brute_force(awkward, awkward_rows, as_if_large, dedup):
    assert collect_dedup_result(
        dedup, with_conflicting_columns(awkward)
    ) == to_multiset(brute_force_dedup(awkward_rows))


@pytest.mark.parametrize("length", [8, 21, 50])
def test_skew_handling_preserves_matches_of_frequent_passages(
    frame, as_if_large, length
):
    rng = random.Random(length)
    passages = [
        make_random_text(seed, num_words)
        for seed, num_words in enumerate([1, 1, 1, 2, 2, 3, 5, 6, 12, 30])
    ]
    rows = [
        (rng.randrange(10**6), " ".join(rng.choices(passages, k=6))) for _ in range(300)
    ]
    dedup = SuffixArrayDedup(length, block_bytes=3000, shard_bytes=2000, crowd=8)
    assert collect_dedup_result(dedup, frame(DOCUMENT_SCHEMA, rows)) == to_multiset(
        brute_force_dedup(rows, length)
    )


def test_deduplicates_periodic_texts_across_blocks(frame, as_if_large):
    rows = [
        (doc_id, "ha " * size + make_random_text(doc_id, 5) + "a" * size)
        for doc_id, size in enumerate([900, 20, 30_000, 4000])
    ]
    assert collect_dedup_result(
        SuffixArrayDedup(block_bytes=5000, crowd=2), frame(DOCUMENT_SCHEMA, rows)
    ) == to_multiset(brute_force_dedup(rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None)], [(1, "short"), (2, "short")], [(1, make_random_text(1, 50))]],
)
def test_handles_tables_without_duplicate_candidates(frame, rows):
    assert collect_dedup_result(
        SuffixArrayDedup(), frame(DOCUMENT_SCHEMA, rows)
    ) == to_multiset(brute_force_dedup(rows))


def test_query_matches_brute_force_with_single_file_scan(spark, tiny_dir, given_rows):
    result = queries.repeated_bytes_removed(spark, tiny_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(given_rows)
    ]
    assert to_multiset(result.collect()) == to_multiset(expected)
    assert get_executed_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
