"""Queries for feature cleaning, scaling and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import LINE_NUMBER_COL, USER_ID_COL, filter_labelled
from attrition.features.cleaning import Cleaner, CleaningModel, apply_rules
from attrition.features.preparation import Preparation
from attrition.features.rules import (
    Drop,
    FillAndCap,
    Formula,
    Impute,
    ReplaceOutliers,
    Winsorize,
)
from attrition.features.scaling import MinMaxScaler
from attrition.plans.common import (
    MODEL_RANGES,
    reorder_columns,
    cleaned,
    pack_means_into_arrays,
    build_raw_dataset,
    materialise_training_dataset,
)
from attrition.runtime import materialize, new_work_dir
from attrition.sources.tables import read_table


def impute_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median, mean and mode in separate columns, and missing genders with the mode."""
    profiles = read_table(spark, data_dir, "raw_profiles").selectExpr(
        LINE_NUMBER_COL,
        USER_ID_COL,
        "age AS age_by_median",
        "age AS age_by_mean",
        "age AS age_by_mode",
        "gender AS gender_by_mode",
    )
    rules = {
        "age_by_median": Impute("median"),
        "age_by_mean": Impute("mean"),
        "age_by_mode": Impute("mode"),
        "gender_by_mode": Impute("mode"),
    }
    imputed_df = apply_rules(profiles, rules)
    return imputed_df.withColumn("age_by_mode", imputed_df["age_by_mode"].cast("int"))


def replace_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IQR outliers in level and spend and replace them with the median."""
    columns = ["level", "donate_total"]
    sample = read_table(spark, data_dir, "raw_sample").select(USER_ID_COL, *columns)
    return reorder_columns(
        apply_rules(sample, dict.fromkeys(columns, ReplaceOutliers(flag=True))),
        first=[USER_ID_COL, *columns],
    )


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip daily play time to its 5th and 95th percentiles, and cap the kill/death ratio at its 95th."""
    sessions = read_table(spark, data_dir, "raw_sessions").drop(
        "win_rate", "leavings_rate"
    )
    return apply_rules(
        sessions, {"kd": Winsorize(lower=None), "session_player": Winsorize()}
    )


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the features of all players, using statistics fitted on the labelled players."""
    return pack_means_into_arrays(
        cleaned(materialize(build_raw_dataset(spark, data_dir)))
    )


def custom_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with custom rules: log-transform payments, flag missing pings, drop audience type and skip `kd`."""
    rules = {
        "pay_amt": Formula("if({x} >= 0, log1p({x}), NULL)"),
        "avg_min_ping": Impute("mean", flag_missing=True),
        "core_type_nm": Drop(),
    }
    cleaner = Cleaner(rules, exclude=["kd"], fill_value=-1)
    packed_df = pack_means_into_arrays(
        cleaned(materialize(build_raw_dataset(spark, data_dir)), cleaner)
    )
    return reorder_columns(
        packed_df,
        last=[name for name in packed_df.columns if name.endswith("_missing")],
    )


def fit_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the cleaning model, and return its fill values and bounds."""
    model_dir = new_work_dir(spark, "cleaning")
    Cleaner().fit(materialise_training_dataset(spark, data_dir)).save(model_dir)
    return (
        CleaningModel.load(model_dir).statistics(spark).drop("row_count", "null_count")
    )


def approx_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the default rule's fill values and caps in a single pass, with a relative rank error of 0.001."""
    statistics = (
        Cleaner(rank_error=0.001)
        .fit(materialise_training_dataset(spark, data_dir))
        .statistics(spark)
    )
    return statistics.filter(statistics["rule"] == FillAndCap.name).drop(
        "rule", "lower_bound"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the model features of all players, using ranges fitted on the labelled players."""
    features = materialize(
        cleaned(materialize(build_raw_dataset(spark, data_dir, MODEL_RANGES)))
    )
    return pack_means_into_arrays(
        MinMaxScaler().fit(filter_labelled(features)).transform(features)
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's k-means cluster as four one-hot columns, plus the distance to its centroid."""
    dataset = materialize(build_raw_dataset(spark, data_dir, MODEL_RANGES))
    cleaning_model, cluster_model = (
        Preparation(components=0).fit(filter_labelled(dataset)).stages
    )
    clustered_df = cluster_model.assign(cleaning_model.transform(dataset))
    return clustered_df.select(
        USER_ID_COL, *_get_columns_with_prefix(clustered_df, "cluster_"), "distance"
    )


def weak_feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the features that correlate weakly with churn to three principal components per player."""
    dataset = materialize(build_raw_dataset(spark, data_dir, MODEL_RANGES))
    projected_df = (
        Preparation(clusters=0).fit(filter_labelled(dataset)).transform(dataset)
    )
    return projected_df.select(
        USER_ID_COL, *_get_columns_with_prefix(projected_df, "pca_")
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned model features of all players, with cluster flags and principal components."""
    dataset = materialize(build_raw_dataset(spark, data_dir, MODEL_RANGES))
    packed_df = pack_means_into_arrays(
        Preparation().fit(filter_labelled(dataset)).transform(dataset)
    )
    pca_cols = _get_columns_with_prefix(packed_df, "pca_")
    reordered_df = reorder_columns(
        packed_df, last=_get_columns_with_prefix(packed_df, "cluster_")
    )
    return reordered_df.selectExpr("*", f"array({', '.join(pca_cols)}) AS pca").drop(
        *pca_cols
    )


def _get_columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]
