"""Test exact and approximate vector search against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrition.llm import queries
from attrition.llm.exact_search import MTreeSearch
from attrition.llm.graph_partition import balanced_partition
from attrition.llm.learned_partitions import LearnedPartitions, nearest
from attrition.llm.m_tree import MTree
from attrition.llm.vectors import Block, filter_valid_vectors
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support import assert_tables_equal, get_executed_plan

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_block(matrix) -> Block:
    return Block(np.arange(len(matrix)), np.arange(len(matrix)), np.array(matrix))


def make_clustered_vectors(
    count: int, dimensions: int, num_clusters: int
) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = rng.normal(size=(num_clusters, dimensions))[
        np.arange(count) % num_clusters
    ]
    points += rng.normal(0, 0.1, points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_search(rows, k, is_query=lambda vec_id: True):
    for query_index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            scores = [
                (-dot_product(query, vector), vec_id)
                for index, (vec_id, vector) in enumerate(rows)
                if index != query_index
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


def dot_product(left, right):
    total = 0
    for a, b in zip(left, right):
        total += a * b
    return total


@pytest.fixture
def awkward_vectors():
    """Return edge-case embedding rows as a tuple of (valid rows, all rows)."""
    rng = np.random.default_rng(1)
    valid_rows = list(
        enumerate((rng.normal(size=(60, 4)) * rng.lognormal(size=(60, 1))).tolist())
    )
    valid_rows += [(100 + i, [3.0, -3.0, 0.1, 2.0]) for i in range(40)]
    valid_rows += [
        valid_rows[0],
        (1, [9.0, 9.0, 9.0, 9.0]),
        (-1, [0.0] * 4),
        (-2, []),
        (-3, [5.0]),
        (-4, [1.0] * 6),
    ]
    invalid_rows = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [1.0, -math.inf]),
        (None, [7.0] * 4),
    ]
    return valid_rows, valid_rows + invalid_rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=60
    ),
    st.sampled_from([1, 10**5, 5 * 10**8]),
    st.integers(2, 6),
    st.integers(1, 5),
)
def test_m_tree_search_is_exact_with_tied_scores(vectors, scale, page_size, k):
    block = make_block(np.array(vectors) * scale)
    hits = MTree.from_bytes(MTree.build(block, page_size).to_bytes()).search(block, k)
    rows = list(enumerate(block.matrix.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_search(rows, k)
    ]
    assert list(zip(*(values.tolist() for values in hits[:3]))) == expected


def test_m_tree_prunes_most_dot_products_on_clustered_vectors():
    block = make_block((make_clustered_vectors(3000, 8, 40) * 1024).astype(np.int64))
    tree = MTree.build(block, 16)
    assert np.diff(tree.pages).max() <= 16 and sorted(
        tree.objects[tree.children < 0]
    ) == list(range(3000))
    assert tree.search(make_block(block.matrix[:100]), 5).products < 0.1 * 100 * 3000


def test_overflowing_scores_are_clamped_to_int64_range():
    block = make_block([[2**62], [2**62], [1], [-(2**62)]])
    hits = MTree.build(block, 2).search(block, 3)
    assert hits.scores[hits.queries == 0].tolist() == [2**63 - 1, 2**62, -(2**63)]


@pytest.mark.parametrize("k", [5, 500])
def test_exact_search_matches_brute_force_on_edge_case_rows(
    frame, awkward_vectors, as_if_large, k
):
    valid_rows, rows = awkward_vectors
    corpus = filter_valid_vectors(
        with_conflicting_columns(frame(EMBEDDING_SCHEMA, rows))
    )
    quantised_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    result = MTreeSearch(shard_size=30, page_size=4).top_k(corpus, corpus, k)
    assert to_multiset(result.collect()) == to_multiset(
        brute_force_search(quantised_rows, k)
    )


def test_replicated_queries_are_not_broadcast(frame):
    corpus = filter_valid_vectors(
        frame(EMBEDDING_SCHEMA, enumerate(make_clustered_vectors(100, 4, 5).tolist()))
    )
    result = MTreeSearch(shard_size=30).top_k(corpus, corpus.filter("vec_id < 10"), 3)
    assert len(result.collect()) == 30 and "Broadcast" not in get_executed_plan(result)


@pytest.mark.parametrize(("k", "probes"), [(5, 100), (500, 1)])
def test_probing_enough_partitions_is_exact_on_edge_case_rows(
    frame, awkward_vectors, as_if_large, k, probes
):
    valid_rows, rows = awkward_vectors
    corpus = filter_valid_vectors(
        with_conflicting_columns(frame(EMBEDDING_SCHEMA, rows))
    )
    index = LearnedPartitions(
        sample_size=50, sample_per_partition=10, slab_size=8, steps=100
    ).fit(corpus)
    nonzero_rows = [row for row in valid_rows if any(row[1])]
    assert len(index.sizes) == 5 and index.sizes.sum() == len(nonzero_rows)
    assert to_multiset(index.search(corpus, k, probes).collect()) == to_multiset(
        brute_force_search(nonzero_rows, k)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([-0.0, 0.0, 0.5]), min_size=2, max_size=2), min_size=1
    ),
    st.integers(1, 4),
)
def test_reranking_is_exact_with_many_duplicates(vectors, k):
    block = make_block(vectors * 3)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_search(
            list(enumerate(vectors * 3)), k
        )
    ]
    assert (
        list(zip(*(values.tolist() for values in nearest(block, block, k)))) == expected
    )


def test_duplicate_candidates_are_capped_per_vector():
    block = make_block([[1.0, 2.0], [2.0, 1.0]] * 500 + [[3.0, 0.0]])
    assert block.first_copies(3).tolist() == [0, 1, 2, 3, 4, 5, 1000]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_block(make_clustered_vectors(1200, 16, 24))
    sources, targets, _ = nearest(points, points, 10)
    labels = balanced_partition(1200, sources, targets, 6, 0.1, 1)
    assert (
        np.bincount(labels).max() <= 220
        and (labels[sources] != labels[targets]).mean() < 0.05
    )


def test_clustered_vectors_need_few_probes(frame):
    rows = list(enumerate(make_clustered_vectors(2000, 16, 40).tolist()))
    corpus = filter_valid_vectors(frame(EMBEDDING_SCHEMA, rows))
    index = LearnedPartitions(sample_size=1000, sample_per_partition=50).fit(corpus)
    query_df = corpus.filter("vec_id < 80")
    probes = index.probes_for(query_df, 10)
    retrieved = {
        (row.query_id, row.vec_id)
        for row in index.search(query_df, 10, probes).collect()
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_search(
            rows, 10, lambda vec_id: vec_id < 80
        )
    }
    assert probes <= 3 and len(retrieved & ground_truth) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize(("k", "probes"), [(5, 100), (500, 1)])
def test_subpartitioning_preserves_edge_case_rows(
    frame, awkward_vectors, as_if_large, k, probes
):
    valid_rows, rows = awkward_vectors
    corpus = filter_valid_vectors(frame(EMBEDDING_SCHEMA, rows))
    index = LearnedPartitions(
        sample_size=30, sample_per_partition=10, partition_rows=12, steps=50
    ).fit(corpus)
    nonzero_rows = [row for row in valid_rows if any(row[1])]
    assert 3 < len(index.sizes) <= 9 and index.sizes.sum() == len(nonzero_rows)
    assert to_multiset(index.search(corpus, k, probes).collect()) == to_multiset(
        brute_force_search(nonzero_rows, k)
    )


def test_partition_count_scales_with_corpus_and_queries_need_few_probes(frame):
    points = make_clustered_vectors(12_000, 16, 150)
    corpus = filter_valid_vectors(frame(EMBEDDING_SCHEMA, enumerate(points.tolist())))
    partitioner = LearnedPartitions(
        sample_size=1200, sample_per_partition=120, partition_rows=150, steps=300
    )
    small_index = partitioner.fit(corpus.filter("vec_id < 3000"))
    index = partitioner.fit(corpus)
    assert len(index.sizes) > 2.5 * len(small_index.sizes) and index.sizes.sum() == len(
        points
    )

    query_df = corpus.filter("vec_id < 600")
    scores = points[:600] @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id, top_ids in enumerate(np.argsort(-scores)[:, :10].tolist())
        for vec_id in top_ids
    }
    probes = index.probes_for(query_df, 10)
    retrieved = {
        (row.query_id, row.vec_id)
        for row in index.search(query_df, 10, probes).collect()
    }
    assert probes <= 0.05 * len(index.sizes) and len(
        retrieved & ground_truth
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_tables_without_candidates(frame, rows):
    corpus = filter_valid_vectors(frame(EMBEDDING_SCHEMA, rows))
    index = LearnedPartitions(steps=5).fit(corpus)
    assert MTreeSearch().top_k(corpus, corpus, 3).collect() == []
    assert index.search(corpus, 3, index.probes_for(corpus, 3)).collect() == []


def test_exact_query_matches_duckdb(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.LARGEST_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_tables_equal(queries.exact_neighbours(spark, small_dir).toArrow(), expected)


def test_approximate_query_has_high_recall_and_exact_scores(spark, small_dir):
    table = pq.read_table(
        f"{small_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    rows = list(zip(*table.to_pydict().values()))
    retrieved = queries.approximate_neighbours(spark, small_dir).collect()
    vectors = dict(rows)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_search(
            rows, 20, lambda vec_id: vec_id % 20 == 0
        )
    }
    assert len(retrieved) == len(ground_truth) and len(
        {(row.query_id, row.vec_id) for row in retrieved} & ground_truth
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == dot_product(vectors[row.query_id], vectors[row.vec_id])
        for row in retrieved
    )
