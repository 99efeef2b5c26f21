"""Tests for precision-recall and ROC curves, using hand-computed and brute-force references."""

import numpy as np
import pytest

from attrition.modelling.metrics import threshold_curve
from tests.support import assert_rows_equal, roc_auc

SCORE_SCHEMA = "is_churned INT, probability DOUBLE"


def test_groups_tied_scores_and_breaks_best_threshold_ties_by_highest(frame):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.1), (None, 0.7)]
    expected = [
        (0.9, 1, 1, 1, 0, 1, 3, 1.0, 0.5, 2 / 3, 0.0, True, 5 / 6, 0.75),
        (0.5, 3, 1, 2, 2, 0, 1, 0.5, 1.0, 2 / 3, 2 / 3, False, 5 / 6, 0.75),
        (0.1, 1, 0, 2, 3, 0, 0, 0.4, 1.0, 4 / 7, 1.0, False, 5 / 6, 0.75),
    ]
    assert_rows_equal(threshold_curve(frame(SCORE_SCHEMA, rows)), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, 0.2)], [(0.2, 1, 0, 0, 1, 0, 0, 0.0, 0.0, 0.0, 1.0, True, None, None)]),
        ([(1, 0.2)], [(0.2, 1, 1, 1, 0, 0, 0, 1.0, 1.0, 1.0, 0.0, True, None, 1.0)]),
    ],
)
def test_handles_empty_and_single_class_input(frame, rows, expected):
    assert_rows_equal(threshold_curve(frame(SCORE_SCHEMA, rows)), expected)


def test_counts_accumulate_across_partitions(frame, as_if_large):
    rng = np.random.default_rng(3)
    scores = np.append(rng.random(2000).round(3), np.full(1000, 0.25))
    labels = (rng.random(3000) < scores).astype(int)
    curve = threshold_curve(
        frame(SCORE_SCHEMA, zip(labels.tolist(), scores.tolist()))
    ).toPandas()
    predicted_positive = scores >= curve.threshold.to_numpy()[:, None]
    assert sorted(curve.threshold) == sorted(set(scores))
    assert (list(curve.tp), list(curve.fp)) == (
        list(predicted_positive @ labels),
        list(predicted_positive @ (1 - labels)),
    )
    assert curve.roc_auc.unique() == pytest.approx([roc_auc(labels, scores)])
