"""Speculative BPE: tokenize each word greedily, verify the result, and fall back to exact merging on failure.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. This makes a greedy tokenization cheap to verify.
"""

import heapq
import re
from array import array
from itertools import pairwise

import numpy as np
import pandas as pd

from attrition.llm.arrays import ranges
from attrition.llm.batches import to_binary_array, flatten_bytes
from attrition.llm.vocabulary import NO_MERGE, Vocabulary
from attrition.llm.word_split import find_word_starts

# Each vectorized pass advances all words by one step, so longer words are tokenized in chunks and merged individually.
LONG_WORD_BYTES = 64

# Token arrays have one entry per byte: the token id at a token's first byte, and this sentinel at the rest.
_TOKEN_CONTINUATION = -1


def encode_bytes(
    vocabulary: Vocabulary,
    data: np.ndarray,
    offsets: np.ndarray,
    specials_as_text: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated UTF-8 texts and return the token ids and each text's offset into them."""
    special_tokens = (
        [] if specials_as_text else _find_special_tokens(vocabulary, data, offsets)
    )
    boundaries = np.concatenate((offsets, *(span for span, _ in special_tokens)))
    is_start = find_word_starts(data, boundaries, vocabulary.classes)
    for (start, end), _ in special_tokens:
        is_start[start + 1 : end] = False
    starts = np.append(np.flatnonzero(is_start), len(data))

    words = to_binary_array(data, starts).dictionary_encode()
    codes = words.indices.to_numpy()
    word_bytes, word_offsets = flatten_bytes(words.dictionary)
    tokens = encode_words(vocabulary, word_bytes, word_offsets)
    for (start, _), token_id in special_tokens:
        word_idx = codes[np.searchsorted(starts, start)]
        tokens[word_offsets[word_idx] : word_offsets[word_idx + 1]] = (
            _TOKEN_CONTINUATION
        )
        tokens[word_offsets[word_idx]] = token_id

    positions = np.flatnonzero(tokens != _TOKEN_CONTINUATION)
    encoded, encoded_offsets = flatten_bytes(
        to_binary_array(
            tokens[positions].astype(np.int32), np.searchsorted(positions, word_offsets)
        ).take(codes)
    )
    return (
        encoded.view(np.int32),
        encoded_offsets[np.searchsorted(starts, offsets)] // 4,
    )


def encode_words(
    vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Encode the words delimited by `word_offsets`, storing each token id at the position of its first byte."""
    tokens = tokenize_greedy(vocabulary, data, word_offsets)
    mistokenized = find_mistokenized_words(vocabulary, tokens, word_offsets)
    starts = word_offsets[mistokenized]
    lengths = word_offsets[mistokenized + 1] - word_offsets[mistokenized]
    positions = ranges(starts, lengths)
    tokens[positions] = vocabulary.byte_ids[data[positions]]
    is_short = lengths <= LONG_WORD_BYTES
    _merge_short_words(vocabulary, tokens, starts[is_short], lengths[is_short])
    for start, length in zip(starts[~is_short], lengths[~is_short]):
        tokens[start : start + length] = _merge_long_word(
            vocabulary, tokens[start : start + length].tolist()
        )
    return tokens


def tokenize_greedy(
    vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Tokenize each word from left to right, always taking the longest matching token."""
    chunk_counts = -(-np.diff(word_offsets) // LONG_WORD_BYTES)
    starts = np.repeat(word_offsets[:-1], chunk_counts) + LONG_WORD_BYTES * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    ends = np.append(starts[1:], len(data))
    tokens = np.full(len(data), _TOKEN_CONTINUATION)
    while len(starts):
        tokens[starts] = matched_ids = vocabulary.longest_match(data, starts, ends)
        starts = starts + vocabulary.lengths[matched_ids]
        unfinished = np.flatnonzero(starts < ends)
        starts = starts[unfinished]
        ends = ends[unfinished]
    return tokens


def find_mistokenized_words(
    vocabulary: Vocabulary, tokens: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return the indices of words containing an adjacent token pair that BPE would never produce."""
    positions = np.flatnonzero(tokens != _TOKEN_CONTINUATION)
    token_ids = tokens[positions]
    word_idx = np.repeat(np.arange(len(word_offsets) - 1), np.diff(word_offsets))[
        positions
    ]
    pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
    pair_codes, unique_pairs = pd.factorize(
        token_ids[pair_starts] * vocabulary.size + token_ids[pair_starts + 1]
    )
    is_compatible = vocabulary.compatible(*np.divmod(unique_pairs, vocabulary.size))
    return np.flatnonzero(
        np.bincount(word_idx[pair_starts[~is_compatible[pair_codes]]])
    )


def _merge_short_words(
    vocabulary: Vocabulary, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place to words of byte tokens. Each pass applies every word's leftmost lowest-ranked merge.

    Words with the same token count form a matrix. After a merge, a row moves to the next narrower matrix.
    """
    max_width = int(lengths.max(initial=1))
    positions = np.empty((0, max_width), np.int64)
    ranks = np.empty((0, max_width), np.int64)
    for width in range(max_width, 1, -1):
        new_positions = starts[lengths == width, None] + np.arange(width)
        new_ranks = np.full(new_positions.shape, NO_MERGE)
        token_ids = tokens[new_positions]
        new_ranks[:, :-1] = vocabulary.rank(
            token_ids[:, :-1].ravel(), token_ids[:, 1:].ravel()
        ).reshape(-1, width - 1)
        positions = np.concatenate((positions, new_positions))
        ranks = np.concatenate((ranks, new_ranks))

        columns = ranks.argmin(axis=1)
        has_merge = ranks[np.arange(len(ranks)), columns] != NO_MERGE
        rows = np.flatnonzero(has_merge)
        columns = columns[rows]
        flat_idx = rows * width + columns
        positions = positions.ravel()
        ranks = ranks.ravel()
        tokens[positions[flat_idx]] = merged_ids = vocabulary.merged[ranks[flat_idx]]
        tokens[positions[flat_idx + 1]] = _TOKEN_CONTINUATION

        has_left = columns > 0
        has_right = columns + 2 < width
        ranks[flat_idx] = NO_MERGE
        ranks[flat_idx[has_left] - 1] = vocabulary.rank(
            tokens[positions[flat_idx[has_left] - 1]], merged_ids[has_left]
        )
        ranks[flat_idx[has_right]] = vocabulary.rank(
            merged_ids[has_right], tokens[positions[flat_idx[has_right] + 2]]
        )
        keep_mask = np.repeat(has_merge, width)
        keep_mask[flat_idx + 1] = False
        positions = positions[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)


def _merge_long_word(vocabulary: Vocabulary, tokens: list[int]) -> list[int]:
    """Apply BPE merges to one word of byte tokens, using a min-heap of candidate merges."""
    ranks, length = vocabulary.ranks, len(tokens)
    prev_pos = array("i", range(-1, length))
    next_pos = array("i", range(1, length + 2))
    candidates = [
        ranks[pair] * length + pos
        for pos, pair in enumerate(pairwise(tokens))
        if pair in ranks
    ]
    heapq.heapify(candidates)
    tokens = [*tokens, _TOKEN_CONTINUATION]
    while candidates:
        rank, pos = divmod(heapq.heappop(candidates), length)
        right = next_pos[pos]
        if ranks.get((tokens[pos], tokens[right])) != rank:
            continue
        tokens[pos], tokens[right] = int(vocabulary.merged[rank]), _TOKEN_CONTINUATION
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[right]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (pair := (tokens[left], tokens[right])) in ranks:
                heapq.heappush(candidates, ranks[pair] * length + left)
    return tokens[:length]


def _find_special_tokens(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> list[tuple[tuple[int, int], int]]:
    """Return the byte span and id of each special token that appears literally in the texts."""
    texts = data.tobytes()
    present_tokens = sorted(
        (token for token in vocabulary.specials if token in texts),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    matches = (
        match
        for start, end in pairwise(offsets.tolist())
        for match in pattern.finditer(texts, start, end)
    )
    return [(match.span(), vocabulary.specials[match[0]]) for match in matches]
