"""Min-max scaling using the feature ranges of the training data."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from attrition.columns import VECTOR_COL, resolve_model_features, require_columns
from attrition.features.stage import FittedStage, rewrite_columns
from attrition.functions.sql_text import literal, quote
from attrition.operators.order_statistics import long_form


class ScalingModel(FittedStage):
    """Scales each feature's training range to [0, 1], without clipping. Constant features map to 0."""

    @classmethod
    def identity(cls, features: Sequence[str]) -> "ScalingModel":
        """Return a model that leaves the values of the given features unchanged."""
        return cls(ranges=dict.fromkeys(features, (0.0, 1.0)))

    @property
    def features(self) -> list[str]:
        return list(self.learned["ranges"])

    def narrowed(self, features: Sequence[str]) -> "ScalingModel":
        """Return a model for a subset of the features, in the given order."""
        return ScalingModel(
            ranges={name: self.learned["ranges"][name] for name in features}
        )

    def vectors(self, dataset: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select `keep_cols` and assemble the scaled features into the array column `vector`."""
        scaled_sql = ", ".join(self._expressions(dataset).values())
        return dataset.selectExpr(
            *map(quote, keep_cols), f"array({scaled_sql}) AS {VECTOR_COL}"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rewrite_columns(
            dataset,
            {name: {name: sql} for name, sql in self._expressions(dataset).items()},
        )

    def _expressions(self, dataset: DataFrame) -> dict[str, str]:
        require_columns(dataset, self.features, "the model's features")
        return {
            name: (
                f"(double({quote(name)}) - {literal(low)}) / {literal(high - low)}"
                if low != high
                else "0D"
            )
            for name, (low, high) in self.learned["ranges"].items()
        }


class MinMaxScaler(Estimator):
    """Fits the range of the given features (default: all numeric ones). `allow_nulls=False` raises on nulls."""

    def __init__(
        self, features: Sequence[str] | None = None, *, allow_nulls: bool = True
    ):
        super().__init__()
        self.features = features
        self.allow_nulls = allow_nulls

    def _fit(self, dataset: DataFrame) -> ScalingModel:
        features = resolve_model_features(dataset, self.features)
        stats_df = (
            long_form(dataset, features)
            .groupBy("series")
            .agg(F.min("value"), F.max("value"), bool_or(col("value").isNull()))
        )
        ranges = dict.fromkeys(features, (None, None))
        cols_with_nulls = []
        for feature_index, low, high, has_nulls in stats_df.collect():
            ranges[features[feature_index]] = (low, high)
            if has_nulls:
                cols_with_nulls.append(features[feature_index])
        if cols_with_nulls and not self.allow_nulls:
            raise ValueError(
                f"Clean these features first, they have missing values: {', '.join(sorted(cols_with_nulls))}"
            )
        return ScalingModel(ranges=ranges)
