"""Queries for dataset splitting, column permutation and class rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import LABEL_COL, USER_ID_COL
from attrition.features.scaling import MinMaxScaler
from attrition.operators import permutation, splits
from attrition.operators.neighbours import find_nearest_neighbours
from attrition.operators.oversampling import (
    oversample_minority,
    summarise_class_balance,
    filter_minority_class,
    generate_synthetic_rows,
)
from attrition.operators.records import union_with_source_name
from attrition.operators.vectors import expand_feature_vector
from attrition.plans.common import pack_means_into_arrays, build_training_features
from attrition.runtime import materialize
from attrition.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled players 70/30, preserving exact class proportions."""
    return splits.stratified_split(
        read_table(spark, data_dir, "raw_sample").select(USER_ID_COL, LABEL_COL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled players to three stratified folds in user ID order."""
    return splits.stratified_folds(
        read_table(spark, data_dir, "raw_sample").select(USER_ID_COL, LABEL_COL)
    )


def permute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies of the sample with level or spend permuted, using both independent and shared permutations."""
    columns = ["level", "donate_total"]
    sample = read_table(spark, data_dir, "raw_sample").select(USER_ID_COL, *columns)
    permuted_dfs = {
        "independent": permutation.permute_columns(sample, columns),
        "shared": permutation.permute_columns(sample, columns, shared=True),
    }
    return union_with_source_name(permuted_dfs, "mode").select(
        "mode", permutation.SHUFFLED, USER_ID_COL, permutation.DONOR, *columns
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each player within the minority class, using scaled features."""
    vectors_df, _ = _build_scaled_vectors(spark, data_dir)
    return find_nearest_neighbours(filter_minority_class(vectors_df))


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each player within the minority class.

    On average, they are at most 5% further away than the exact nearest neighbours.
    """
    vectors_df, _ = _build_scaled_vectors(spark, data_dir)
    return find_nearest_neighbours(filter_minority_class(vectors_df), tolerance=0.05)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMOTE rows that bring the minority class to 30% of the majority, with their source players."""
    vectors_df, feature_cols = _build_scaled_vectors(spark, data_dir)
    return pack_means_into_arrays(
        expand_feature_vector(generate_synthetic_rows(vectors_df), feature_cols)
    )


def balance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced training set and report its class distribution before and after oversampling."""
    vectors_df, _ = _build_scaled_vectors(spark, data_dir)
    return summarise_class_balance(materialize(oversample_minority(vectors_df)))


def _build_scaled_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    features = build_training_features(spark, data_dir)
    scaler_model = MinMaxScaler().fit(features)
    return (
        scaler_model.vectors(features, [USER_ID_COL, LABEL_COL]),
        scaler_model.features,
    )
