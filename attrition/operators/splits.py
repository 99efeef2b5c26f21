"""Train/test splits and cross-validation folds with exact stratification.

Each split is computed from the ids and labels alone and reduces to a few thresholds. Applying
it is a simple projection, so the wide feature rows are never shuffled.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from attrition.columns import LABEL_COL, USER_ID_COL, filter_labelled
from attrition.functions.draws import DEFAULT_SEED, random_index, uniform
from attrition.operators.order_statistics import compute_order_statistics
from attrition.operators.running_totals import with_row_index
from attrition.runtime import run_concurrently

SUBSET, TRAIN, TEST = "subset", "train", "test"
FOLD_COL = "fold"
CLASS_LABELS = (0, 1)


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class, with 0 for a missing class."""
    class_counts = dict(
        filter_labelled(df)
        .groupBy(LABEL_COL)
        .count()
        .limit(len(CLASS_LABELS) + 1)
        .collect()
    )
    if not class_counts.keys() <= set(CLASS_LABELS):
        raise ValueError(f"{LABEL_COL} must be 0, 1 or null")
    return {label: class_counts.get(label, 0) for label in CLASS_LABELS}


def stratified_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with a `subset` column set to `test` for `test_fraction` of each class, rounded half up.

    Test players are those with the lowest seeded random values, so the split is independent of row order and partitioning.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, got {test_fraction}"
        )

    def get_last_test_rank(class_size: int) -> int:
        return (
            math.floor(Fraction(str(test_fraction)) * class_size + Fraction(1, 2)) - 1
        )

    labelled_df = filter_labelled(df)
    random_value = uniform(seed, "split", USER_ID_COL)
    random_values_df = labelled_df.select(
        col(LABEL_COL).cast("int").alias("series"),
        random_value.alias("value"),
        lit(1).alias("rows"),
        lit(0).alias("events"),
    )
    class_stats = compute_order_statistics(
        random_values_df,
        len(CLASS_LABELS),
        lambda _, count, nulls: [get_last_test_rank(count)],
    )
    thresholds = [
        stats.value_at(get_last_test_rank(stats.count)) if stats.runs else -1.0
        for stats in class_stats
    ]
    is_test = random_value <= lit(thresholds)[col(LABEL_COL).cast("int")]
    return labelled_df.withColumn(SUBSET, when(is_test, TEST).otherwise(TRAIN))


def train_test_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames from `stratified_split`."""
    split_df = stratified_split(df, test_fraction, seed)
    return split_df.filter(col(SUBSET) == TRAIN).drop(SUBSET), split_df.filter(
        col(SUBSET) == TEST
    ).drop(SUBSET)


def stratified_folds(df: DataFrame, folds: int = 3) -> DataFrame:
    """Return the labelled rows with a `fold` column that divides each class into equal parts in id order."""
    _check_fold_count(folds)
    labelled_df = filter_labelled(df)
    ids_df = labelled_df.select(USER_ID_COL, LABEL_COL)
    class_counts, ranked_df = run_concurrently(
        lambda: count_by_class(ids_df),
        lambda: with_row_index(ids_df, "position", [USER_ID_COL], by=[LABEL_COL]),
    )
    fold_from_rank = expr(
        f"int(position * {folds} div if({LABEL_COL} = 1, {class_counts[1]}, {class_counts[0]})) AS {FOLD_COL}"
    )
    fold_boundaries = (
        ranked_df.groupBy(LABEL_COL, fold_from_rank).agg(F.min(USER_ID_COL)).collect()
    )

    fold_from_id = lit(0)
    for label, fold_index, min_id in sorted(fold_boundaries):
        fold_from_id = when(
            (col(LABEL_COL) == label) & (col(USER_ID_COL) >= min_id), fold_index
        ).otherwise(fold_from_id)
    return labelled_df.withColumn(FOLD_COL, fold_from_id)


def group_folds(
    df: DataFrame, group: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with a `fold` column that assigns each group, such as a clan, to a single fold."""
    _check_fold_count(folds)
    return filter_labelled(df).withColumn(
        FOLD_COL, random_index(folds, seed, "fold", group).cast("int")
    )


def _check_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {folds}")
