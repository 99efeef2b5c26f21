"""A fitted churn model, including the preprocessing needed to score new players."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from attrition.columns import (
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
    USER_ID_COL,
    VECTOR_COL,
)
from attrition.features.scaling import MinMaxScaler, ScalingModel
from attrition.sources.filesystem import check_safe_to_overwrite, require_path_exists

THRESHOLD = 0.5


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the predicted class by thresholding the churn probability."""
    return scored_df.withColumn(
        PREDICTION_COL, (col(PROBABILITY_COL) > THRESHOLD).cast("int")
    )


@dataclass(frozen=True)
class ChurnModel:
    """A pipeline of optional preprocessing stages, a scaler for an ordered feature list, and a classifier."""

    scaling: ScalingModel
    classifier: ProbabilisticClassificationModel
    preparation: Sequence[Transformer] = ()

    @property
    def features(self) -> list[str]:
        return self.scaling.features

    def after(self, *stages: Transformer) -> "ChurnModel":
        """Return a copy of the model with the given fitted stages prepended to its preprocessing."""
        return replace(self, preparation=(*stages, *self.preparation))

    def score(self, dataset: DataFrame, *, refit_scaling: bool = False) -> DataFrame:
        """Return each player's id, label (if present), churn `probability` and `predicted` class, without a shuffle.

        `refit_scaling` refits the scaler on this batch, so each score then depends on the other rows in the batch.
        """
        preprocessed_df = PipelineModel(list(self.preparation)).transform(dataset)
        scaler = (
            MinMaxScaler(self.features).fit(preprocessed_df)
            if refit_scaling
            else self.scaling
        )
        passthrough_cols = [
            name for name in (USER_ID_COL, LABEL_COL) if name in dataset.columns
        ]
        return self.score_vectors(scaler.vectors(preprocessed_df, passthrough_cols))

    def score_vectors(self, vectors_df: DataFrame) -> DataFrame:
        """Score already scaled features, replacing the `vector` column with `probability` and `predicted`."""
        scored_df = self.classifier.transform(
            vectors_df.withColumn("features", array_to_vector(VECTOR_COL))
        )
        # A random forest trained without any churned players outputs no probability for that class.
        class_probabilities = vector_to_array(col(self.classifier.getProbabilityCol()))
        churn_probability = coalesce(get(class_probabilities, 1), lit(0.0)).alias(
            PROBABILITY_COL
        )
        return with_prediction(
            scored_df.select(
                *[name for name in vectors_df.columns if name != VECTOR_COL],
                churn_probability,
            )
        )

    def save(self, path: str) -> None:
        """Save as a `PipelineModel`, overwriting any existing model."""
        check_safe_to_overwrite(
            SparkSession.active(), path, own_names=("metadata", "stages")
        )
        PipelineModel(
            [*self.preparation, self.scaling, self.classifier]
        ).write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        require_path_exists(spark, f"{path}/metadata", "Saved model")
        *preprocessing_stages, scaler, classifier = PipelineModel.load(path).stages
        return cls(scaler, classifier, tuple(preprocessing_stages))
