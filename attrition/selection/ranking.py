"""Feature ranking and selection based on score tables with one row per feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, row_number

from attrition.columns import resolve_model_features
from attrition.operators.correlation import label_correlations
from attrition.runtime import create_small_dataframe

# An information value below this range is not predictive; one above it suggests target leakage.
INFORMATION_VALUE_BOUNDS = (0.01, 0.8)


def with_rank(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Add a 1-based `rank` column, ordered by descending score and then by feature name.

    The unpartitioned window is safe because there is only one row per feature.
    """
    return scores.withColumn(
        "rank", row_number().over(Window.orderBy(desc(score_col), "feature"))
    )


def select_top_features(
    scores: DataFrame,
    score_col: str = "score",
    *,
    count: int | None = None,
    above: float | None = None
) -> list[str]:
    """Return feature names by descending score, optionally only the top `count` or those scoring over `above`."""
    filtered_df = scores if above is None else scores.filter(col(score_col) > above)
    sorted_rows = sorted(
        filtered_df.select("feature", score_col).collect(),
        key=lambda row: (-row[score_col], row.feature),
    )
    return [row.feature for row in sorted_rows[:count]]


def select_correlated_features(
    dataset: DataFrame, features: Sequence[str] | None = None, threshold: float = 0.01
) -> DataFrame:
    """Return the features whose absolute correlation `|r|` with the label exceeds the threshold, ranked by `|r|`."""
    correlations = label_correlations(
        dataset, resolve_model_features(dataset, features)
    )
    rows = [(name, r, abs(r)) for name, r in correlations.items() if abs(r) > threshold]
    return with_rank(
        create_small_dataframe(
            dataset.sparkSession, rows, "feature STRING, r DOUBLE, score DOUBLE"
        )
    )


def select_by_information_value(
    iv_df: DataFrame,
    min_iv: float = INFORMATION_VALUE_BOUNDS[0],
    max_iv: float = INFORMATION_VALUE_BOUNDS[1],
) -> DataFrame:
    """Flag and count features with an information value in range, ruling out weak predictors and likely leakage."""
    flagged_df = iv_df.withColumn("selected", col("iv").between(min_iv, max_iv))
    return flagged_df.withColumn(
        "selected_count", count_if("selected").over(Window.partitionBy()).cast("int")
    )
