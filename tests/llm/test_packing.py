"""Test minimum bin slack packing against exhaustive search, and packed sequences against the documents' tokens."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from attrition.llm import queries
from attrition.llm.bin_slack import solve_subset_sum, plan_windows
from attrition.llm.packing import SequencePacker
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)


def validate_and_get_sequence_lengths(chunks) -> list[int]:
    """Assert that sequence IDs and chunk offsets are contiguous, and return the length of each sequence."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(chunks):
        assert offset == sum(lengths_by_sequence[sequence_id]) and length > 0
        lengths_by_sequence[sequence_id].append(length)
    assert list(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return [sum(lengths) for lengths in lengths_by_sequence.values()]


@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_exhaustive_search(histogram, capacity):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    selected = solve_subset_sum(histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_subset_sum_beats_greedy_longest_first():
    assert solve_subset_sum({7: 1, 5: 1, 4: 3, 3: 1}, 13) == Counter({5: 1, 4: 2})


@given(HISTOGRAMS, st.sampled_from([0, 3, 40]))
def test_plan_assigns_every_token_exactly_once(histogram, max_slack):
    placements = [
        (step, part)
        for part in plan_windows(histogram, 40, max_slack)
        for step in range(part.count)
    ]
    actual = [
        (part.whole, part.first + step, part.skip + position)
        for step, part in placements
        for position in range(part.length)
    ]
    expected = [
        (size, index, position)
        for size, count in histogram.items()
        for index in range(count)
        for position in range(size)
    ]
    assert sorted(actual) == sorted(expected)
    lengths = validate_and_get_sequence_lengths(
        (part.window + step, part.offset, part.length) for step, part in placements
    )
    assert all(length <= 40 for length in lengths) and all(
        length >= 40 - max_slack for length in lengths[:-1]
    )
    assert max_slack < 40 or all(part.length == part.whole for _, part in placements)


@pytest.mark.parametrize("lengths", [range(1, 1025), range(513, 1025), [600]])
def test_plan_size_is_bounded_for_large_corpus(lengths):
    assert (
        len(plan_windows({length: 10**10 // length for length in lengths}, 1024, 8))
        < 50_000
    )


@pytest.mark.parametrize(
    "packer", [SequencePacker(), SequencePacker(capacity=64, separator=7, max_slack=0)]
)
def test_packing_preserves_all_tokens_of_edge_case_rows(
    awkward, awkward_rows, vocabulary, tokenizer, as_if_large, packer
):
    chunks = packer.pack(with_conflicting_columns(awkward), vocabulary).collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    )
    expected = Counter()
    for doc_id, text in awkward_rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            packer.separator,
        ]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    assert (
        max(
            validate_and_get_sequence_lengths(
                (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
            )
        )
        == packer.capacity
    )


def test_duplicates_over_half_capacity_are_packed_with_little_padding(
    frame, vocabulary
):
    chunks_df = SequencePacker().pack(
        frame(DOCUMENT_SCHEMA, [(1, " the" * 599)] * 200).repartition(4), vocabulary
    )
    assert (
        len(
            validate_and_get_sequence_lengths(
                chunks_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 118
    )


def test_sequences_are_concatenated_and_padded(frame, vocabulary):
    packer = SequencePacker(capacity=8)
    chunks_df = packer.pack(
        frame(DOCUMENT_SCHEMA, [(1, "a b c"), (2, "d")]), vocabulary
    )
    (sequence,) = packer.sequences(chunks_df, padding=9).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        64,
        275,
        269,
        0,
        67,
        0,
        9,
        9,
    ]
    assert (sequence.length, sequence.offsets) == (6, [0, 4])


def test_handles_empty_input(frame, vocabulary):
    assert SequencePacker().pack(frame(DOCUMENT_SCHEMA, []), vocabulary).collect() == []


def test_packed_pieces_query_preserves_tokens_and_fills_sequences(
    spark, tiny_dir, given_rows, tokenizer
):
    chunks = sorted(queries.packed_pieces(spark, tiny_dir).collect())
    for doc_id, text in given_rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        assert [0, *accumulate(chunk.length for chunk in doc_chunks)] == [
            *(chunk.start for chunk in doc_chunks),
            len(ids),
        ]
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
            for chunk in doc_chunks
        )
    lengths = validate_and_get_sequence_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
