"""Column name constants and helpers shared across the library."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

USER_ID_COL = "user_id"
LABEL_COL = "is_churned"
ANCHOR_DATE_COL = "login_last_dt"
LOG_DATE_COL = "log_dt"
LINE_NUMBER_COL = "line_no"
VECTOR_COL = "vector"
PROBABILITY_COL = "probability"
PREDICTION_COL = "predicted"

# Activity after the anchor date leaks the label, because churned players have none.
LEAKING_RANGES = ("less",)

_RANGE_SUFFIX = re.compile(r"_([0-9]+|less|more)$")


def family(column: str) -> str:
    """Return the lowercase name without its look-back range suffix: `kd_2` and `kd_more` map to `kd`."""
    return _RANGE_SUFFIX.sub("", column.lower())


def group_columns_by_family(columns: Sequence[str]) -> dict[str, list[str]]:
    """Group columns by family, such as all weekly columns of one metric."""
    return {
        name: [column for column in columns if family(column) == name]
        for name in map(family, columns)
    }


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the player ID, the label and the line number."""
    return [
        name
        for name in df.columns
        if name not in (USER_ID_COL, LABEL_COL, LINE_NUMBER_COL)
    ]


def resolve_model_features(
    df: DataFrame, selected: Sequence[str] | None = None
) -> list[str]:
    """Return the selected features, or all numeric ones by default, since models can't use unencoded strings."""
    if selected is not None:
        require_columns(df, selected, "the model's features")
        return list(selected)
    features = set(feature_columns(df))
    return [name for name in numeric_columns(df) if name in features]


def drop_ranges(df: DataFrame, ranges: Collection[str] = LEAKING_RANGES) -> DataFrame:
    """Drop the columns of the given look-back ranges."""
    suffixes = tuple(f"_{name}" for name in ranges)
    return df.drop(*[name for name in df.columns if name.endswith(suffixes)])


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the labelled rows, for training."""
    return df.filter(f"{LABEL_COL} IS NOT NULL")


def filter_unlabelled(df: DataFrame) -> DataFrame:
    """Return the unlabelled rows without the label column, for scoring."""
    return df.filter(f"{LABEL_COL} IS NULL").drop(LABEL_COL)


def require_columns(df: DataFrame, columns: Collection[str], purpose: str) -> None:
    """Raise `ValueError` if any columns are missing, listing them and what they are needed for."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Missing columns for {purpose}: {', '.join(missing)}")
