"""Test word vectors against direct counting, the network on known functions, and the classifier on held-out labels."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from attrition.llm import queries
from attrition.llm.network import Network, fit_temperature
from attrition.llm.quality import QualityClassifier
from attrition.llm.random_indexing import RandomIndexing
from attrition.llm.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    to_multiset,
    make_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
SMALL_CLASSIFIER = QualityClassifier(RandomIndexing(slots=256), steps=200)


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return make_random_text(seed, 30).upper().replace(" ", "!! ")


def test_context_vectors_sum_neighbour_index_vectors(awkward, awkward_rows):
    indexing = RandomIndexing(slots=64, dimensions=16)
    vectors, sums = np.zeros((2, 64, 16))
    np.put_along_axis(vectors, *indexing.index_vectors(64), axis=1)
    rotated = np.roll(vectors, 1, axis=1)
    for _, text in awkward_rows:
        for left, right in pairwise(
            xxh3_64_intdigest(word) % 64 for word in (text or "").encode().split()
        ):
            sums[right] += vectors[left]
            sums[left] += rotated[right]
    assert indexing.fit(awkward).contexts == pytest.approx(
        sums / np.linalg.norm(sums, axis=1, keepdims=True), abs=1e-6
    )


def test_pooling_averages_over_full_text(awkward):
    vectors = RandomIndexing(slots=64).fit(awkward)
    pooled = vectors.pool(
        pa.array(["a b " * 10_000 + "C! 4 " * 5000, "a", "b", "C!", "4", None, " "])
    )
    assert pooled[0] == pytest.approx(
        np.array([2, 2, 1, 1]) @ pooled[1:5] / 6, abs=1e-4
    )
    assert not pooled[5:].any()


def test_network_learns_xor():
    points = np.random.default_rng(1).uniform(-1, 1, (2000, 2)) + 5
    classes = (points > 5).sum(axis=1) % 2
    network = Network.fit(
        points[:1000],
        np.eye(2)[classes[:1000]],
        hidden_units=16,
        steps=1000,
        penalty=0,
        seed=1,
    )
    assert (
        network.probabilities(points[1000:]).argmax(axis=1) == classes[1000:]
    ).mean() > 0.97


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (20_000, 1))
    classes = (rng.random(20_000) < 1 / (1 + np.exp(-logits[:, 0]))).astype(int)
    overconfident_logits = np.hstack([0 * logits, 3 * logits])
    assert fit_temperature(overconfident_logits, np.eye(2)[classes]) == pytest.approx(
        3, rel=0.1
    )


def test_classifier_handles_edge_case_rows_and_labels(frame, awkward, awkward_rows):
    examples = [
        (
            100 + seed,
            make_low_quality_text(seed) if seed % 2 else make_random_text(seed, 30),
        )
        for seed in range(60)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples[:40]]
    labels += [
        (100, 1),
        (100, 0),
        (101, None),
        (None, 1),
        (1, 0),
        (9, 1),
        (102, 7),
        (999, 0),
    ]
    documents = with_conflicting_columns(
        awkward.union(frame(DOCUMENT_SCHEMA, examples))
    )
    model = SMALL_CLASSIFIER.fit(
        documents, with_conflicting_columns(frame(LABEL_SCHEMA, labels))
    )

    rows = model.score(documents).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        awkward_rows + examples
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (not (row.text or "").strip())
        for row in rows
    )
    filtered_rows = model.keep(documents, 0.7).collect()
    assert {row.doc_id for row in filtered_rows} & set(range(140, 160)) == set(
        range(140, 160, 2)
    )
    assert all(row[2:] == CONFLICTING_COLUMNS for row in filtered_rows)


def test_classifier_handles_empty_or_minimal_training_data(frame):
    documents = frame(DOCUMENT_SCHEMA, [(1, "some words")])
    empty_df = frame(DOCUMENT_SCHEMA, [])
    assert (
        SMALL_CLASSIFIER.fit(documents, frame(LABEL_SCHEMA, []))
        .score(documents)
        .first()
        .score
        == 1
    )
    assert (
        SMALL_CLASSIFIER.fit(documents, frame(LABEL_SCHEMA, [(1, 1)]))
        .score(documents)
        .first()
        .score
        > 0.7
    )
    assert (
        SMALL_CLASSIFIER.fit(empty_df, frame(LABEL_SCHEMA, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, small_dir):
    scored_df = queries.quality_scores(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id", "left"
    )
    rows = scored_df.toPandas()
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.7)).all()
    held_out = rows[rows.held_out].dropna()
    assert (held_out.predicted == held_out.quality).mean() > 0.96
    assert not {
        row.doc_id for row in queries.training_labels(spark, small_dir).collect()
    } & set(held_out.doc_id)
