"""Out-of-sample evaluation of classifiers: holdout splits, model comparison and cross-validation.

Scaling and oversampling are fitted on each training split only, which prevents data leakage from
the held-out players and keeps synthetic rows out of the evaluation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from attrition.columns import LABEL_COL, PREDICTION_COL, USER_ID_COL
from attrition.functions.draws import DEFAULT_SEED
from attrition.modelling.classifiers import BoostedTrees, Classifier
from attrition.modelling.metrics import aggregate, classification_metrics, f1
from attrition.modelling.training import TrainingSet
from attrition.operators.oversampling import SYNTHETIC_COL, Oversampling
from attrition.operators.records import union_with_source_name
from attrition.operators.splits import FOLD_COL, stratified_folds, train_test_split
from attrition.operators.vectors import expand_feature_vector
from attrition.runtime import (
    map_concurrently,
    map_concurrently_by_key,
    create_small_dataframe,
)


@dataclass(frozen=True)
class Holdout:
    """A training set and its unscaled held-out test set."""

    training: TrainingSet
    held_out: DataFrame

    @classmethod
    def split(
        cls,
        dataset: DataFrame,
        features: Sequence[str] | None = None,
        *,
        test_share: float = 0.3,
        seed: int = DEFAULT_SEED,
        oversampling: Oversampling = Oversampling(),
        scale: bool = True,
    ) -> "Holdout":
        """Create a stratified random train/test split of a cleaned, materialized dataset."""
        train_df, test_df = train_test_split(dataset, test_share, seed)
        return cls(
            TrainingSet.prepare(train_df, features, oversampling, scale=scale), test_df
        )

    def narrowed(self, features: Sequence[str]) -> "Holdout":
        return replace(self, training=self.training.narrowed(features))

    def held_out_vectors(self) -> DataFrame:
        """Return the held-out feature vectors, scaled with the training set's scaler."""
        return self.training.scaling.vectors(self.held_out, [USER_ID_COL, LABEL_COL])

    def predict(self, classifier: Classifier = BoostedTrees()) -> DataFrame:
        """Fit on the training set and score the held-out players."""
        return self.training.fit(classifier).score(self.held_out)


def compare_candidates(
    candidates: Mapping[str, tuple[Holdout, Classifier]], name_col: str
) -> DataFrame:
    """Fit the candidates concurrently and return the feature count and holdout metrics of each."""

    def score_candidate(name: str) -> DataFrame:
        holdout, classifier = candidates[name]
        return holdout.predict(classifier).withColumn(
            "feature_count", lit(len(holdout.training.features))
        )

    scored_df = union_with_source_name(
        map_concurrently_by_key(score_candidate, candidates), name_col
    )
    metrics_df = classification_metrics(scored_df, by=[name_col, "feature_count"])
    return metrics_df.selectExpr(
        *metrics_df.columns[:2],
        "tp + fp + fn + tn AS holdout_rows",
        *metrics_df.columns[2:],
    )


def build_fold_holdouts(
    dataset: DataFrame,
    num_folds: int = 3,
    features: Sequence[str] | None = None,
    *,
    assign: Callable[..., DataFrame] = stratified_folds,
    oversampling: Oversampling = Oversampling(),
    balance_first: bool = False,
) -> list[Holdout]:
    """Build one holdout per fold. `assign(dataset, folds=num_folds)` must add a zero-based `fold` column.

    `balance_first` oversamples before assigning folds. This leaks synthetic rows into the validation
    sets and inflates the scores; use it only to compare with results that were produced the same way.
    """
    if balance_first:
        balanced = TrainingSet.prepare(dataset, features, oversampling)
        dataset, oversampling = expand_feature_vector(
            balanced.rows, balanced.features
        ).drop(SYNTHETIC_COL), Oversampling(ratio=0)
    folds_df = assign(dataset, folds=num_folds)

    def build_holdout(fold: int) -> Holdout:
        train_df, test_df = (
            folds_df.filter(condition).drop(FOLD_COL)
            for condition in (col(FOLD_COL) != fold, col(FOLD_COL) == fold)
        )
        return Holdout(TrainingSet.prepare(train_df, features, oversampling), test_df)

    return map_concurrently(build_holdout, range(num_folds))


def cross_validate(
    folds: Sequence[Holdout], classifier: Classifier = BoostedTrees()
) -> DataFrame:
    """Return one row per fold with its size, confusion matrix counts and F1, plus the mean F1 across folds."""

    def evaluate_fold(fold: Holdout) -> tuple:
        churned = col(LABEL_COL) == 1
        predicted_churn = col(PREDICTION_COL) == 1
        counts = map(
            count_if,
            (
                churned,
                churned & predicted_churn,
                ~churned & predicted_churn,
                churned & ~predicted_churn,
            ),
        )
        return fold.predict(classifier).agg(count("*"), *counts, aggregate(f1)).first()

    results = map_concurrently(evaluate_fold, folds)
    mean_f1 = fmean(result[-1] for result in results)
    return create_small_dataframe(
        folds[0].held_out.sparkSession,
        [(fold_index, *result, mean_f1) for fold_index, result in enumerate(results)],
        """fold INT, validation_rows BIGINT, validation_churned BIGINT, tp BIGINT, fp BIGINT, fn BIGINT,
        f1 DOUBLE, mean_f1 DOUBLE""",
    )
