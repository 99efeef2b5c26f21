"""Tests for feature ranking and selection, using brute-force references and synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from attrition.modelling.training import TrainingSet
from attrition.modelling.validation import build_fold_holdouts
from attrition.selection.ranking import select_top_features, with_rank
from tests.support import collect_column


@pytest.fixture(scope="module")
def training(planted):
    return TrainingSet.prepare(planted)


@pytest.fixture(scope="module")
def folds(planted):
    return build_fold_holdouts(planted, 2)


def brute_force_mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    # Digamma of 1, 2, ... up to an additive constant, which cancels out in the result.
    digamma = np.append([np.nan, 0], np.cumsum(1 / np.arange(1, len(values))))
    distances = np.abs(values[:, None] - values)
    same_class = labels[:, None] == labels
    radius = np.sort(np.where(same_class, distances, np.inf), axis=1)[:, 3]
    neighbour_counts = (distances < radius[:, None]).sum(axis=1)
    return max(
        0.0,
        digamma[len(values)]
        + digamma[3]
        - digamma[same_class.sum(axis=1)].mean()
        - digamma[neighbour_counts].mean(),
    )


def test_ranking_breaks_ties_by_feature_name(frame):
    scores_df = frame(
        "feature STRING, score DOUBLE", [("b", 1.0), ("c", 2.0), ("a", 1.0), ("d", 0.0)]
    )
    assert collect_column(with_rank(scores_df), "feature", order="rank") == [
        "c",
        "a",
        "b",
        "d",
    ]
    assert select_top_features(scores_df, above=0) == ["c", "a", "b"]
