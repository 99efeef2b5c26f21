"""Tests for metrics, training, validation, model selection and model persistence."""

import time
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from attrition.modelling.classifiers import BoostedTrees, Logistic, RandomForest
from attrition.modelling.metrics import classification_metrics
from attrition.modelling.model import ChurnModel, with_prediction
from attrition.modelling.training import CACHED_ROWS_SETTING, TrainingSet
from attrition.modelling.validation import (
    Holdout,
    compare_candidates,
    cross_validate,
    build_fold_holdouts,
)
from attrition.operators.splits import group_folds
from attrition.runtime import map_concurrently
from tests.support import assert_rows_equal, collect_column, roc_auc

SCORE_SCHEMA = "is_churned INT, probability DOUBLE"
SMALL_BOOSTED_TREES = BoostedTrees(n_estimators=5)


@pytest.fixture(scope="module")
def holdout(planted):
    return Holdout.split(planted)


@pytest.fixture(scope="module")
def folds(planted):
    return build_fold_holdouts(planted, 2)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            list(zip([1, 1, 1, 0, 0, 0, 0], [0.9, 0.6, 0.4, 0.7, 0.6, 0.2, 0.1])),
            (2, 2, 1, 2, 0.5, 0.666667, 0.571429, 0.568749, 0.708333),
        ),
        ([(1, 0.0), (1, 0.5)], (0, 0, 2, 0, 0, 0, 0, 17.615962, None)),
        ([], (0, 0, 0, 0, 0, 0, 0, None, None)),
    ],
)
def test_metrics_match_hand_computed_values(frame, rows, expected):
    metrics = classification_metrics(with_prediction(frame(SCORE_SCHEMA, rows))).first()
    assert tuple(metrics) == pytest.approx(expected, abs=1e-6)


def test_auc_matches_pairwise_reference(frame, as_if_large):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.random(900).round(2))
    labels = (rng.random(900) < scores).astype(int)
    metrics = classification_metrics(
        with_prediction(frame(SCORE_SCHEMA, zip(labels, scores)))
    ).first()
    assert metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=1e-12)


def test_holdout_rows_do_not_leak_into_training(planted, holdout):
    training_pdf = holdout.training.rows.toPandas()
    original_pdf = training_pdf[~training_pdf.synthetic]
    assert sorted(
        [*original_pdf.user_id, *collect_column(holdout.held_out, "user_id")]
    ) == collect_column(planted, "user_id")
    assert (
        len(training_pdf) == holdout.training.size
        and training_pdf.is_churned.sum()
        == 3 * (training_pdf.is_churned == 0).sum() // 10
    )
    assert np.stack(original_pdf.vector).min(axis=0).tolist() == [0] * 5
    assert np.stack(original_pdf.vector).max(axis=0).tolist() == [1, 1, 1, 1, 0]


def test_logistic_regression_minimises_summed_loss_with_unit_l2_penalty(holdout):
    training_pdf = holdout.training.rows.toPandas()
    model = holdout.training.fit(Logistic()).classifier
    features = np.stack(training_pdf.vector)
    weights = model.coefficients.toArray()
    residuals = (
        1 / (1 + np.exp(-features @ weights - model.intercept))
        - training_pdf.is_churned.to_numpy()
    )
    np.testing.assert_allclose(
        [*(residuals @ features + weights), residuals.sum()], 0, atol=0.02
    )


def test_compares_arbitrary_classifiers_and_feature_subsets(holdout):
    candidates = {
        "signal": (holdout.narrowed(["strong", "weak"]), DecisionTreeClassifier()),
        "noise": (holdout.narrowed(["other noise"]), Logistic()),
    }
    noise, signal = sorted(compare_candidates(candidates, "name").collect())
    assert (signal.feature_count, noise.feature_count, signal.holdout_rows) == (
        2,
        1,
        holdout.held_out.count(),
    )
    assert signal.roc_auc > 0.85 > 0.7 > noise.roc_auc


def test_saved_model_overwrites_previous_model_and_reproduces_scores(
    spark, planted, holdout, tmp_path
):
    holdout.training.fit(Logistic()).save(str(tmp_path))
    model = holdout.training.narrowed(["weak", "strong"]).fit(SMALL_BOOSTED_TREES)
    model.save(str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    scores = sorted(model.score(planted).collect())
    assert loaded_model.features == ["weak", "strong"]
    assert_rows_equal(
        loaded_model.score(planted.select(*reversed(planted.columns))), scores
    )
    assert_rows_equal(loaded_model.score(planted.where("user_id < '010'")), scores[:10])
    assert (
        sorted(
            loaded_model.score(
                planted.where("user_id < '010'"), refit_scaling=True
            ).collect()
        )
        != scores[:10]
    )
    with pytest.raises(ValueError, match="Missing columns.*strong"):
        loaded_model.score(planted.drop("strong"))
    with pytest.raises(FileNotFoundError, match="Saved model"):
        ChurnModel.load(spark, str(tmp_path / "absent"))


def test_model_trained_on_single_class_predicts_that_class(planted):
    training_set = TrainingSet.prepare(planted.where("is_churned = 0"))
    for classifier in (Logistic(), SMALL_BOOSTED_TREES, RandomForest(n_estimators=3)):
        assert set(
            collect_column(training_set.fit(classifier).score(planted), "predicted")
        ) == {0}


@pytest.mark.parametrize(
    ("rows", "message"),
    [([(1, None, 1.0)], "no labelled"), ([(1, 0, None)], "missing values: x")],
)
def test_rejects_invalid_training_data(frame, rows, message):
    with pytest.raises(ValueError, match=message):
        TrainingSet.prepare(frame("user_id INT, is_churned INT, x DOUBLE", rows))


def test_unencoded_string_columns_are_excluded_from_features(planted):
    players_df = planted.selectExpr(
        "user_id", "is_churned", "'Ulmarest' AS country", "strong", "1 AS line_no"
    )
    assert TrainingSet.prepare(players_df).features == ["strong"]


def test_cross_validation_evaluates_each_player_once(planted, folds):
    results_pdf = cross_validate(folds, Logistic()).toPandas()
    assert results_pdf.validation_rows.tolist() == pytest.approx([300, 300], abs=1)
    assert (
        (results_pdf.tp + results_pdf.fn).sum()
        == results_pdf.validation_churned.sum()
        == sum(collect_column(planted, "is_churned"))
    )
    assert results_pdf.f1.tolist() == pytest.approx(
        list(
            2 * results_pdf.tp / (2 * results_pdf.tp + results_pdf.fp + results_pdf.fn)
        )
    )
    assert results_pdf.mean_f1.tolist() == pytest.approx([results_pdf.f1.mean()] * 2)


def test_custom_fold_assignment_with_oversampling_before_split(planted):
    folds = build_fold_holdouts(
        planted,
        2,
        ["strong"],
        assign=partial(group_folds, group="user_id"),
        balance_first=True,
    )
    assert (
        sum(fold.held_out.count() for fold in folds)
        == TrainingSet.prepare(planted).size
        > 600
    )


@pytest.mark.parametrize(("rows_per_core", "side_by_side"), [(1, 1), (10_000, 2)])
def test_fits_run_concurrently_only_within_cached_row_limit(
    holdout, settings, rows_per_core, side_by_side
):
    active_fits, observed_concurrency = [], []

    class ConcurrencyTrackingClassifier(DecisionTreeClassifier):
        def fit(self, dataset, params=None):
            active_fits.append(self)
            time.sleep(2)
            observed_concurrency.append(len(active_fits))
            active_fits.remove(self)

    settings(CACHED_ROWS_SETTING, str(rows_per_core))
    map_concurrently(
        holdout.training.fit,
        [ConcurrencyTrackingClassifier(), ConcurrencyTrackingClassifier()],
    )
    assert len(observed_concurrency) == 2 and max(observed_concurrency) == side_by_side
