"""Word vectors built by random indexing (Kanerva, Kristoferson and Holst, 2000), mean-pooled per document.

Every word has a fixed, sparse index vector with a few random +1/-1 entries. Its context vector is the
sum of its neighbours' index vectors across the corpus, so words used in similar contexts get similar
vectors. Word-shape features also have index vectors, which gives even out-of-vocabulary words a
meaningful vector. Words are hashed into a fixed number of slots, so the model size is constant.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from attrition.llm.arrays import run_starts
from attrition.llm.batches import (
    BatchSchema,
    to_binary_array,
    slice_batches,
    to_bytes_list,
    flatten_bytes,
)

SIGNS_PER_VECTOR = 4

# Word-shape features and their cardinalities: letter case, first character type (letter, digit or
# punctuation), trailing digit or punctuation mark, length bucket, and whether the word repeats the previous one.
_CASES = 3
_OPENINGS = 3
_ENDINGS = len(string.punctuation) + 2
_LENGTH_BOUNDS = (2, 3, 4, 6, 9, 14, 25)
_WORD_FEATURE_SIZES = (_CASES, _OPENINGS, _ENDINGS, len(_LENGTH_BOUNDS) + 1, 2)
_BYTE_FLAGS = np.zeros(256, np.int64)
_BYTE_FLAGS[list(string.digits.encode())] = 1
_BYTE_FLAGS[list(string.punctuation.encode())] = 2 + np.arange(len(string.punctuation))

_WORD_BATCH_SIZE = 8192
_STRIPE_SUMS_SCHEMA = BatchSchema(stripe="int32", sums="binary")
_SLOTS_PER_STRIPE = 8


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: distinct words, one code per occurrence, and text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = np.flatnonzero(
            pc.binary_length(encoded.dictionary).to_numpy()[codes]
        )
        return cls(
            encoded.dictionary,
            codes[non_empty],
            np.searchsorted(non_empty, word_lists.offsets.to_numpy()),
        )

    def slots(self, num_slots: int) -> np.ndarray:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(self.distinct)), np.uint64
        )
        return (hashes % np.uint64(num_slots)).astype(np.int64)[self.codes]

    def followers(self) -> np.ndarray:
        """Return the indices of all word occurrences except the first of each text."""
        has_previous = np.ones(len(self.codes) + 1, bool)
        has_previous[self.offsets] = False
        return np.flatnonzero(has_previous)

    def forms(self) -> np.ndarray:
        """Encode the word-shape features of each occurrence as a single integer id."""
        data, word_offsets = flatten_bytes(self.distinct)
        data = np.append(data, np.uint8(0))
        is_lower, is_upper = (
            np.asarray(check(self.distinct))
            for check in (pc.utf8_is_lower, pc.utf8_is_upper)
        )
        features = (
            is_lower + 2 * is_upper,
            np.minimum(_BYTE_FLAGS[data[word_offsets[:-1]]], _OPENINGS - 1),
            _BYTE_FLAGS[data[word_offsets[1:] - 1]],
            np.searchsorted(
                _LENGTH_BOUNDS, pc.utf8_length(self.distinct).to_numpy(), "right"
            ),
            0,
        )
        shape_ids = np.ravel_multi_index(features, _WORD_FEATURE_SIZES)[self.codes]
        non_first = self.followers()
        shape_ids[non_first] += self.codes[non_first] == self.codes[non_first - 1]
        return shape_ids


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings: the slot's unit context vector, concatenated with the summed word-shape index vectors."""

    contexts: np.ndarray
    forms: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the mean word vector of each text, or a zero vector for a text with no words."""
        words = Words.of(texts)
        table_sums = []
        for table, indices in (
            (self.contexts, words.slots(len(self.contexts))),
            (self.forms, words.forms()),
        ):
            sums = np.zeros((len(texts), table.shape[1]))
            for total, (text_start, text_end) in zip(
                sums, pairwise(words.offsets.tolist())
            ):
                for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                    total += table.take(
                        indices[start : min(start + _WORD_BATCH_SIZE, text_end)], axis=0
                    ).sum(axis=0)
            table_sums.append(sums)
        return (
            np.hstack(table_sums) / np.maximum(np.diff(words.offsets), 1)[:, None]
        ).astype(np.float32)


@dataclass(frozen=True)
class RandomIndexing:
    """Learns `slots` context vectors of length `dimensions`. The defaults produce an 8 MB model."""

    slots: int = 1 << 15
    dimensions: int = 64
    seed: int = 42

    def __post_init__(self):
        if self.slots % _SLOTS_PER_STRIPE or self.dimensions < SIGNS_PER_VECTOR:
            raise ValueError(
                f"Use a multiple of {_SLOTS_PER_STRIPE} slots and at least {SIGNS_PER_VECTOR} dimensions"
            )

    def fit(self, documents: DataFrame) -> WordVectors:
        """Fit word vectors on the corpus. Context sums are integers, so aggregation order does not affect them."""
        partial_sums_df = documents.selectExpr(
            "CAST(text AS STRING) AS text"
        ).mapInArrow(self._accumulate, _STRIPE_SUMS_SCHEMA.schema)
        totals = (
            partial_sums_df.repartition("stripe")
            .mapInArrow(_sum_stripes, _STRIPE_SUMS_SCHEMA.schema)
            .toArrow()
        )
        contexts = np.zeros(
            (self.slots // _SLOTS_PER_STRIPE, _SLOTS_PER_STRIPE * self.dimensions)
        )
        contexts[totals["stripe"].to_numpy()] = _decode_stripes(
            totals["sums"], contexts.shape[1]
        )
        contexts = contexts.reshape(self.slots, self.dimensions)
        contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)

        shape_vectors = np.zeros((*_WORD_FEATURE_SIZES, self.dimensions))
        for feature, values in enumerate(np.indices(_WORD_FEATURE_SIZES)):
            vectors = np.zeros((_WORD_FEATURE_SIZES[feature], self.dimensions))
            np.put_along_axis(
                vectors,
                *self.index_vectors(_WORD_FEATURE_SIZES[feature], feature + 1),
                axis=1,
            )
            shape_vectors += vectors[values]
        return WordVectors(
            contexts.astype(np.float32),
            shape_vectors.reshape(-1, self.dimensions).astype(np.float32),
        )

    def index_vectors(
        self, count: int, stream_id: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and signs of `count` sparse vectors, with one nonzero entry per block of dimensions."""
        rng = np.random.default_rng([self.seed, stream_id])
        block_size = self.dimensions // SIGNS_PER_VECTOR
        positions = rng.integers(
            block_size, size=(count, SIGNS_PER_VECTOR)
        ) + block_size * np.arange(SIGNS_PER_VECTOR)
        return positions, rng.choice([-1, 1], size=positions.shape)

    def _accumulate(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        positions, signs = (
            np.ascontiguousarray(values.T) for values in self.index_vectors(self.slots)
        )
        sums = np.zeros(self.slots * self.dimensions, np.int64)
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            slots = words.slots(self.slots)
            non_first = words.followers()
            left = slots[non_first - 1]
            right = slots[non_first]
            # Rotate the right neighbour's vector by one position to distinguish left and right context.
            for word, neighbour, dims in (
                (right, left, positions),
                (left, right, (positions + 1) % self.dimensions),
            ):
                for dim, sign in zip(dims, signs):
                    np.add.at(
                        sums, word * self.dimensions + dim[neighbour], sign[neighbour]
                    )
        stripes = sums.reshape(-1, _SLOTS_PER_STRIPE * self.dimensions)
        nonzero_ids = np.flatnonzero(stripes.any(axis=1))
        yield _encode_stripes(nonzero_ids, stripes[nonzero_ids])


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in slice_batches(batches, "sums"):
        batch = batch.sort_by("stripe")
        stripe_ids = batch["stripe"].to_numpy()
        group_starts = run_starts(stripe_ids)
        sums = np.add.reduceat(
            flatten_bytes(batch["sums"])[0].view(np.int64).reshape(len(batch), -1),
            group_starts,
        )
        for stripe_id, partial_sum in zip(stripe_ids[group_starts].tolist(), sums):
            totals[stripe_id] = totals.get(stripe_id, 0) + partial_sum
    if totals:
        yield _encode_stripes(np.array(list(totals)), np.array(list(totals.values())))


def _encode_stripes(stripe_ids: np.ndarray, stripes: np.ndarray) -> pa.RecordBatch:
    return _STRIPE_SUMS_SCHEMA.batch(
        stripe_ids,
        to_binary_array(
            stripes.ravel(), stripes.shape[1] * np.arange(len(stripe_ids) + 1)
        ),
    )


def _decode_stripes(sums: pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_bytes(sums)[0].view(np.int64).reshape(-1, width)
