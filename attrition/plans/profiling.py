"""Data profiling queries for the logs and the dataset."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import filter_labelled, numeric_columns, filter_unlabelled
from attrition.operators import correlation, profiling
from attrition.operators.lookback import build_regular_ranges
from attrition.operators.records import union_with_source_name
from attrition.operators.splits import TEST, TRAIN
from attrition.plans.common import (
    MEASURES,
    build_raw_dataset,
    materialise_training_dataset,
    build_training_features,
)
from attrition.runtime import materialize
from attrition.sources.tables import read_logs


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, mode and exact quantiles of every log measure."""
    return profiling.compute_measure_statistics(read_logs(spark, data_dir).values())


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of every log measure in a single pass, with a relative rank error of 0.001."""
    return profiling.compute_approx_measure_quantiles(
        read_logs(spark, data_dir).values()
    )


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the training dataset."""
    return profiling.describe_numeric_columns(
        materialise_training_dataset(spark, data_dir)
    )


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and per-column non-null counts of the train and test datasets."""
    dataset = materialize(build_raw_dataset(spark, data_dir))
    split_dfs = {TRAIN: filter_labelled(dataset), TEST: filter_unlabelled(dataset)}
    return union_with_source_name(
        {name: profiling.compute_completeness(df) for name, df in split_dfs.items()},
        "dataset",
    )


def activity_trend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity trend of churned and retained players over the four weeks up to the anchor date."""
    weekly_ranges = build_regular_ranges(less=False, more=False)
    return profiling.compute_activity_trend(
        materialise_training_dataset(spark, data_dir, weekly_ranges),
        MEASURES,
        len(weekly_ranges),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the cleaned features and the label."""
    features = build_training_features(spark, data_dir)
    return correlation.correlation_matrix(features, numeric_columns(features))


def raw_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations before cleaning, to show relationships that imputation may mask."""
    dataset = materialise_training_dataset(spark, data_dir)
    return correlation.correlation_matrix(dataset, numeric_columns(dataset))
