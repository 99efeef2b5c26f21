"""Scaled and class-balanced training data, prepared once and reused across fits."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Condition

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from attrition.columns import LABEL_COL, USER_ID_COL, VECTOR_COL, filter_labelled
from attrition.features.scaling import MinMaxScaler, ScalingModel
from attrition.modelling.classifiers import BoostedTrees, Classifier
from attrition.modelling.model import ChurnModel
from attrition.operators.oversampling import Oversampling, oversample_minority
from attrition.operators.splits import count_by_class
from attrition.operators.vectors import checkpoint_deterministically
from attrition.runtime import run_concurrently

CACHED_ROWS_SETTING = "spark.attrition.cachedFitRowsPerCore"
DEFAULT_CACHED_ROWS_PER_CORE = 500_000

_running_fit_sizes: list[int] = []
_fit_ended = Condition()


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training `rows` (id, label, feature `vector`, `synthetic` flag) and their fitted scaler."""

    scaling: ScalingModel
    rows: DataFrame
    size: int

    @classmethod
    def prepare(
        cls,
        dataset: DataFrame,
        features: Sequence[str] | None = None,
        oversampling: Oversampling = Oversampling(),
        *,
        scale: bool = True,
    ) -> "TrainingSet":
        """Min-max scale the features of the labelled players, then oversample the minority class.

        Set `scale=False` for features that are already on a common scale, such as weights of evidence.
        """
        if features is not None and not features:
            raise ValueError("There are no features to train on")
        labelled_df = filter_labelled(dataset)
        scaler, class_counts = run_concurrently(
            lambda: MinMaxScaler(features, allow_nulls=False).fit(labelled_df),
            lambda: count_by_class(labelled_df),
        )
        num_rows = sum(class_counts.values()) + oversampling.shortfall(class_counts)
        if num_rows == 0:
            raise ValueError("There are no labelled players to train on")
        scaler = scaler if scale else ScalingModel.identity(scaler.features)
        balanced_df = oversample_minority(
            scaler.vectors(labelled_df, [USER_ID_COL, LABEL_COL]),
            oversampling,
            class_counts,
        )
        return cls(
            scaler, checkpoint_deterministically(balanced_df, num_rows), num_rows
        )

    @property
    def features(self) -> list[str]:
        return self.scaling.features

    def narrowed(self, features: Sequence[str]) -> "TrainingSet":
        """Return a training set with only the selected features, in the given order."""
        feature_indices = {name: index for index, name in enumerate(self.features)}
        unknown_features = [name for name in features if name not in feature_indices]
        if unknown_features or not features:
            raise ValueError(
                f"Choose at least one feature, and only known ones; unknown: {unknown_features}"
            )
        scaler = self.scaling.narrowed(features)
        elements_sql = ", ".join(
            f"{VECTOR_COL}[{feature_indices[name]}]" for name in scaler.features
        )
        return TrainingSet(
            scaler,
            self.rows.withColumn(VECTOR_COL, expr(f"array({elements_sql})")),
            self.size,
        )

    def fit(self, classifier: Classifier = BoostedTrees()) -> ChurnModel:
        estimator = (
            classifier
            if isinstance(classifier, Estimator)
            else classifier.estimator(self.size)
        )
        train_df = self.rows.select(
            col(LABEL_COL).cast("double").alias("label"),
            array_to_vector(VECTOR_COL).alias(
                "features", metadata={"ml_attr": {"num_attrs": len(self.features)}}
            ),
        )
        param_map = {estimator.labelCol: "label", estimator.featuresCol: "features"}
        with _reserve_cache_capacity(self.rows.sparkSession, self.size):
            return ChurnModel(self.scaling, estimator.fit(train_df, param_map))


@contextmanager
def _reserve_cache_capacity(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Block until the cache has capacity for `num_rows` more rows, or until no other fit is running.

    MLlib caches a copy of the training data for each fit and scans it hundreds of times. Concurrent
    fits that evict each other's cached data would read it from disk on every scan.
    """
    rows_per_core = int(
        spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS_PER_CORE))
    )
    capacity = rows_per_core * spark.sparkContext.defaultParallelism
    with _fit_ended:
        _fit_ended.wait_for(
            lambda: not _running_fit_sizes
            or sum(_running_fit_sizes) + num_rows <= capacity
        )
        _running_fit_sizes.append(num_rows)
    try:
        yield
    finally:
        with _fit_ended:
            _running_fit_sizes.remove(num_rows)
            _fit_ended.notify_all()
