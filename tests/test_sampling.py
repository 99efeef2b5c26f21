"""Tests for splits, permutations, nearest neighbours and oversampling, using brute-force references where available."""

import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from attrition.operators import distances
from attrition.operators.distances import nearest_across_split, iter_candidate_blocks
from attrition.operators.neighbours import (
    _limit_duplicate_vectors,
    _assign_tiles_to_group_pairs,
    find_nearest_neighbours,
)
from attrition.operators.oversampling import (
    Oversampling,
    oversample_minority,
    generate_synthetic_rows,
)
from attrition.operators.splits import (
    count_by_class,
    group_folds,
    stratified_folds,
    stratified_split,
)
from attrition.plans import sampling
from attrition.plans.common import MEASURES
from attrition.plans.sql import expand_placeholders
from attrition.runtime import materialize
from attrition.sources.tables import read_table
from tests.support import assert_rows_equal, load_feature_matrix, get_executed_plan

POINT_SCHEMA = "user_id STRING, vector ARRAY<DOUBLE>"
LABELLED_POINT_SCHEMA = "user_id STRING, is_churned INT, vector ARRAY<DOUBLE>"


def brute_force_neighbours(
    ids: list[str], matrix: np.ndarray, k: int = 5
) -> list[tuple]:
    rows = []
    for user_id, point in zip(ids, matrix):
        candidates = sorted(
            pair
            for pair in zip(np.linalg.norm(matrix - point, axis=1).tolist(), ids)
            if pair[1] != user_id
        )
        rows += [
            (user_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(candidates[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    ("share", "expected"),
    [(0.3, {0: 29, 1: 2}), (0.05, {0: 5}), (0, {}), (1, {0: 95, 1: 5})],
)
def test_split_sizes_round_half_up(frame, share, expected):
    players_df = frame(
        "user_id INT, is_churned INT",
        [*[(n, int(n < 5)) for n in range(100)], (100, None)],
    )
    rows = stratified_split(players_df, share).collect()
    assert (
        len(rows),
        Counter(row.is_churned for row in rows if row.subset == "test"),
    ) == (100, expected)


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark, small_dir):
    players_df = read_table(spark, small_dir, "raw_sample").select(
        "user_id", "is_churned"
    )
    split_rows = sorted(sampling.stratified_split(spark, small_dir).collect())
    assert split_rows == sorted(stratified_split(players_df.repartition(7)).collect())
    assert split_rows != sorted(stratified_split(players_df, seed=1).collect())
    assert np.mean(
        [row.subset == "test" for row in split_rows[: len(split_rows) // 2]]
    ) == pytest.approx(0.3, abs=0.04)


def test_stratified_folds_handle_classes_smaller_than_fold_count(frame):
    players_df = frame("user_id STRING, is_churned INT", [("b", 1), ("B", 1), ("c", 0)])
    assert_rows_equal(
        stratified_folds(players_df, 5), [("B", 1, 0), ("b", 1, 2), ("c", 0, 0)]
    )


def test_group_folds_assign_each_group_to_one_fold(frame):
    players_df = frame(
        "user_id INT, is_churned INT, clan INT",
        [(n, n % 2, n % 20) for n in range(100)],
    )
    pairs = {(row.clan, row.fold) for row in group_folds(players_df, "clan").collect()}
    assert (len(pairs), {fold for _, fold in pairs}) == (20, {0, 1, 2})


def test_rejects_non_binary_labels(frame):
    with pytest.raises(ValueError, match="0, 1 or null"):
        count_by_class(frame("is_churned INT", [(2,)]))


def test_shuffled_columns_are_permutations(spark, small_dir):
    sample_pdf = (
        read_table(spark, small_dir, "raw_sample")
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    donor_ids = {}
    permutations_pdf = sampling.permute_columns(spark, small_dir).toPandas()
    for (mode, shuffled_col), permuted_pdf in permutations_pdf.groupby(
        ["mode", "shuffled_column"]
    ):
        permuted_pdf = permuted_pdf.set_index("user_id").sort_index()
        unchanged_col = "level" if shuffled_col == "donate_total" else "donate_total"
        assert (
            sorted(permuted_pdf.donor_id)
            == list(permuted_pdf.index)
            == list(sample_pdf.index)
        )
        assert list(permuted_pdf[shuffled_col]) == list(
            sample_pdf[shuffled_col][permuted_pdf.donor_id]
        ) and permuted_pdf[unchanged_col].equals(sample_pdf[unchanged_col])
        assert (
            abs(permuted_pdf[shuffled_col].rank().corr(sample_pdf[shuffled_col].rank()))
            < 4 / len(sample_pdf) ** 0.5
        )
        donor_ids[mode, shuffled_col] = permuted_pdf.donor_id
    assert donor_ids["shared", "level"].equals(donor_ids["shared", "donate_total"])
    assert (
        donor_ids["independent", "level"] == donor_ids["independent", "donate_total"]
    ).mean() < 0.01


@pytest.mark.parametrize(
    "layout", [{}, {"cell_rows": 12, "tile_rows": 10}, {"cell_rows": 2}]
)
def test_exact_neighbours_with_ties_duplicates_and_outliers(frame, layout):
    rng = np.random.default_rng(2)
    grid_points = rng.integers(0, 3, (60, 3))
    gaussian_points = rng.normal(size=(70, 3))
    matrix = rng.permutation(
        np.vstack(
            [
                grid_points,
                gaussian_points,
                gaussian_points[:8] * 1e-9,
                np.ones((70, 3)),
                [[1e4, 0, 0]],
            ]
        )
    )
    ids = [str(n) for n in range(len(matrix))]
    assert_rows_equal(
        find_nearest_neighbours(frame(POINT_SCHEMA, zip(ids, matrix)), **layout),
        brute_force_neighbours(ids, matrix),
    )


@pytest.mark.parametrize("spread", [1e-30, 1e-7, 1.0])
def test_nearest_across_split_is_exact_in_both_directions_at_any_scale(spread):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 2, (700, 1)) * 1e3 + rng.normal(size=(700, 40)) * spread
    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2)
    distance_matrix[:400, :400] = distance_matrix[400:, 400:] = np.inf
    expected = np.argsort(distance_matrix, axis=1, kind="stable")[:, :3]
    for radii in (
        np.full(700, np.inf),
        distance_matrix[np.arange(700), expected[:, -1]],
    ):
        assert (
            nearest_across_split(points, radii, 400, pa.array(range(700)), 3)[
                1
            ].tolist()
            == expected.ravel().tolist()
        )


def test_binary_features_prune_most_pairs_but_none_within_radius():
    rng = np.random.default_rng(5)
    points = np.hstack([rng.integers(0, 2, (6300, 3)), rng.random((6300, 2))])
    radii = rng.choice([0.5, 1.0, 2**0.5], 6300, p=[0.8, 0.15, 0.05])
    candidate_counts = np.zeros((6000, 300), int)
    for left_indices, right_indices in iter_candidate_blocks(points, radii, 6000):
        candidate_counts[np.ix_(left_indices, right_indices - 6000)] += 1
    binary_distances = np.linalg.norm(
        points[:6000, None, :3] - points[6000:, :3], axis=2
    )
    assert (
        candidate_counts[
            binary_distances <= np.maximum(radii[:6000, None], radii[6000:])
        ]
        == 1
    ).all() and candidate_counts.mean() < 0.5


def test_nearest_across_split_peak_memory_is_below_twice_input_size():
    points = np.random.default_rng(8).normal(size=(16_000, 77))
    tracemalloc.start()
    nearest_across_split(points, np.ones(16_000), 8000, pa.array(np.arange(16_000)), 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * points.nbytes


def test_pairwise_search_skips_points_without_candidates_within_radius(monkeypatch):
    points = np.random.default_rng(9).normal(size=(4000, 30))
    scanned_sizes = []
    original_marked = distances._marked
    points[3999] = points[1000] + 0.01
    monkeypatch.setattr(
        distances,
        "_marked",
        lambda matrix: scanned_sizes.append(matrix.size) or original_marked(matrix),
    )
    query_indices, neighbour_indices, _ = nearest_across_split(
        points, np.ones(4000), 2000, pa.array(range(4000)), 5
    )
    assert (query_indices.tolist(), neighbour_indices.tolist()) == (
        [1000, 3999],
        [3999, 1000],
    )
    assert sum(scanned_sizes) <= 4000


@pytest.mark.parametrize("count", [1, 6])
def test_nearest_within_matches_full_search_with_ties_duplicates_and_outliers(count):
    rng = np.random.default_rng(10)
    grid_points = rng.integers(0, 3, (2500, 6))
    gaussian_points = rng.normal(size=(2300, 6))
    points = rng.permutation(
        np.vstack(
            [grid_points, gaussian_points, gaussian_points[:200] * 1e-9, [[1e4] * 6]]
        )
    )
    expected = distances.nearest_candidates(points, points, count)
    assert all(map(np.array_equal, distances.nearest_within(points, count), expected))


def test_nearest_within_peak_memory_is_below_twice_input_size():
    points = np.random.default_rng(11).normal(size=(16_000, 77))
    tracemalloc.start()
    distances.nearest_within(points, 6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * points.nbytes


def test_duplicate_vectors_are_sorted_by_hash_that_ignores_sign_of_zero(frame):
    points_df = frame(
        POINT_SCHEMA,
        [("c", [0.0, 1.0]), ("a", [-0.0, 1.0]), ("b", [0.0, 1.0]), ("d", [1.0, 0.0])],
    )
    limited_df = _limit_duplicate_vectors(materialize(points_df), 2)
    assert "xxhash64(vector" in get_executed_plan(limited_df)
    assert_rows_equal(
        limited_df.select("user_id", "copy"), [("a", 1), ("b", 2), ("d", 1)]
    )


def test_each_tile_pair_is_assigned_once_with_at_most_four_tiles_per_group_pair(frame):
    pairs = list(combinations(range(21), 2))
    tiles_df = frame("tile BIGINT", [(n,) for n in range(21)])
    assignments = _assign_tiles_to_group_pairs(
        frame("tile BIGINT, other BIGINT", pairs), tiles_df
    ).collect()
    assignment_keys = {(row.meeting, row.tile) for row in assignments}
    assert (
        sorted((row.tile, partner) for row in assignments for partner in row.partners)
        == pairs
    )
    assert all(
        (row.meeting, partner) in assignment_keys
        for row in assignments
        for partner in row.partners
    )
    assert max(Counter(row.meeting for row in assignments).values()) == 4


def test_nearest_across_split_returns_empty_when_no_pair_is_within_radius():
    points = np.repeat([[0.0, 0.0], [1.0, 1.0]], 3, axis=0)
    assert [
        len(result)
        for result in nearest_across_split(points, np.ones(6), 3, pa.array(range(6)), 2)
    ] == [0, 0, 0]


def test_exact_neighbours_with_binary_features_tied_at_radius(frame):
    matrix = np.random.default_rng(6).integers(0, 2, (700, 9)).astype(float)
    ids = [str(n) for n in range(len(matrix))]
    neighbours_df = find_nearest_neighbours(
        frame(POINT_SCHEMA, zip(ids, matrix)), cell_rows=300, tile_rows=400
    )
    assert_rows_equal(neighbours_df, brute_force_neighbours(ids, matrix))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_exact_neighbours_with_fewer_than_k_points(frame, size):
    ids = list("abc"[:size])
    matrix = np.arange(size, dtype=float)[:, None]
    assert_rows_equal(
        find_nearest_neighbours(frame(POINT_SCHEMA, zip(ids, matrix))),
        brute_force_neighbours(ids, matrix),
    )


@pytest.mark.parametrize("cell_rows", [3, 25])
def test_approximate_neighbours_stay_within_tolerance_for_any_partitioning(
    frame, cell_rows
):
    matrix = np.random.default_rng(3).normal(size=(600, 12))
    ids = [str(n) for n in range(len(matrix))]
    points_df = frame(POINT_SCHEMA, zip(ids, matrix))
    neighbours = find_nearest_neighbours(
        points_df, tolerance=0.05, cell_rows=cell_rows
    ).collect()
    assert len(
        {
            (row.user_id, row.neighbour_id)
            for row in neighbours
            if row.user_id != row.neighbour_id
        }
    ) == 5 * len(ids)
    true_distances = [
        np.linalg.norm(matrix[int(row.user_id)] - matrix[int(row.neighbour_id)])
        for row in neighbours
    ]
    assert [row.distance for row in neighbours] == pytest.approx(true_distances)
    assert sum(true_distances) <= 1.05 * sum(
        row[-1] for row in brute_force_neighbours(ids, matrix)
    )
    assert_rows_equal(
        find_nearest_neighbours(
            points_df.repartition(3), tolerance=0.05, cell_rows=cell_rows
        ),
        neighbours,
    )


@pytest.fixture(scope="module")
def minority(small_dir) -> pd.DataFrame:
    return load_feature_matrix(
        expand_placeholders("FROM {{scaled_values}} WHERE is_churned = 1"), small_dir
    )[0]


def test_minority_neighbours_match_brute_force(spark, small_dir, minority):
    expected = brute_force_neighbours(list(minority.index), minority.to_numpy())
    assert_rows_equal(sampling.minority_neighbours(spark, small_dir), expected)


def test_small_minority_class_uses_approximate_search_within_tolerance(
    spark, small_dir, minority
):
    exact_mean_distance = np.mean(
        [
            row[-1]
            for row in brute_force_neighbours(list(minority.index), minority.to_numpy())
        ]
    )
    neighbours_pdf = sampling.approx_minority_neighbours(spark, small_dir).toPandas()
    differences = (
        minority.loc[neighbours_pdf.user_id].to_numpy()
        - minority.loc[neighbours_pdf.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours_pdf.distance, np.linalg.norm(differences, axis=1)
    )
    assert (
        len(neighbours_pdf) == 5 * len(minority)
        and exact_mean_distance * 1.0001
        < neighbours_pdf.distance.mean()
        <= exact_mean_distance * 1.05
    )


def test_rejects_cell_count_above_max_cells(frame):
    points_df = frame(POINT_SCHEMA, [(str(n), [float(n)]) for n in range(50)])
    with pytest.raises(ValueError, match="10 cells"):
        find_nearest_neighbours(points_df, cell_rows=5, max_cells=9)


def test_smote_interpolates_between_nearest_neighbours(spark, small_dir, minority):
    synthetic_pdf = sampling.smote_oversample(spark, small_dir).toPandas()
    majority_count = (
        read_table(spark, small_dir, "raw_sample").where("is_churned = 0").count()
    )
    assert (
        len(synthetic_pdf)
        == synthetic_pdf.synthetic_id.nunique()
        == 3 * majority_count // 10 - len(minority)
    )
    neighbours = brute_force_neighbours(list(minority.index), minority.to_numpy())
    ranks = {
        (user_id, neighbour_id): rank for user_id, rank, neighbour_id, _ in neighbours
    }
    assert {
        ranks[pair] for pair in zip(synthetic_pdf.base_id, synthetic_pdf.neighbour_id)
    } == {1, 2, 3, 4, 5}
    assert synthetic_pdf.weight.between(
        0, 1, "left"
    ).all() and synthetic_pdf.weight.mean() == pytest.approx(0.5, abs=0.06)
    assert synthetic_pdf.base_id.nunique() > 0.7 * len(minority)

    for suffix in (1, 2, 3, 4, "more"):
        synthetic_pdf[[f"{measure}_{suffix}" for measure in MEASURES]] = np.stack(
            synthetic_pdf[f"means_{suffix}"]
        )
    base_vectors = minority.loc[synthetic_pdf.base_id].to_numpy()
    neighbour_vectors = minority.loc[synthetic_pdf.neighbour_id].to_numpy()
    expected = base_vectors + synthetic_pdf[["weight"]].to_numpy() * (
        neighbour_vectors - base_vectors
    )
    np.testing.assert_allclose(synthetic_pdf[minority.columns], expected, atol=1e-9)


@pytest.mark.parametrize(
    ("sizes", "added"),
    [((1000, 30), 270), ((10, 3), 0), ((100, 1), 0), ((0, 0), 0), ((2, 10), 1)],
)
def test_shortfall_returns_required_synthetic_row_count(sizes, added):
    assert Oversampling().shortfall(dict(enumerate(sizes))) == added


def test_oversamples_two_row_non_churned_minority_deterministically(frame):
    points_df = frame(
        LABELLED_POINT_SCHEMA, [(str(n), int(n > 1), [float(n)]) for n in range(12)]
    )
    balanced_rows = oversample_minority(points_df, Oversampling(ratio=1)).collect()
    assert [
        (row.is_churned, 0 <= row.vector[0] <= 1)
        for row in balanced_rows
        if row.synthetic
    ] == [(0, True)] * 8
    assert_rows_equal(
        points_df, [row[:3] for row in balanced_rows if not row.synthetic]
    )
    assert_rows_equal(
        oversample_minority(points_df.repartition(5), Oversampling(ratio=1)),
        balanced_rows,
    )
    assert (
        generate_synthetic_rows(points_df, Oversampling(ratio=0)).dtypes
        == generate_synthetic_rows(points_df, Oversampling(ratio=1)).dtypes
    )
