"""Shared input datasets for queries, and helpers that return wide results in a compact format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import USER_ID_COL, family, filter_labelled
from attrition.features.cleaning import Cleaner
from attrition.functions.sql_text import double_array_sql, quote
from attrition.operators.dataset import build_dataset
from attrition.operators.lookback import WEEKLY_RANGES, DayRange, build_regular_ranges
from attrition.runtime import materialize
from attrition.sources.tables import read_feature_sources, read_table

# The thirteen daily measures, in the element order used by `pack_means_into_arrays`.
MEASURES = (
    "avg_min_ping",
    "disconnect_amt",
    "gold_spent",
    "kd",
    "leavings_rate",
    "pay_amt",
    "reports_amt",
    "sess_with_abusers_amt",
    "session_amt",
    "session_player",
    "silver_spent",
    "trans_amt",
    "win_rate",
)

# Model features exclude the days after the anchor date.
MODEL_RANGES = build_regular_ranges(less=False)


def build_raw_dataset(
    spark: SparkSession, data_dir: str, ranges: Sequence[DayRange] = WEEKLY_RANGES
) -> DataFrame:
    """Build the wide dataset for all players in the extract, without materialising it."""
    return build_dataset(
        read_table(spark, data_dir, "raw_sample"),
        read_feature_sources(spark, data_dir),
        ranges,
    )


def materialise_training_dataset(
    spark: SparkSession, data_dir: str, ranges: Sequence[DayRange] = WEEKLY_RANGES
) -> DataFrame:
    """Build and materialise the wide dataset for labelled players."""
    sample_df = filter_labelled(read_table(spark, data_dir, "raw_sample"))
    return materialize(
        build_dataset(sample_df, read_feature_sources(spark, data_dir), ranges)
    )


def cleaned(dataset: DataFrame, cleaner: Cleaner | None = None) -> DataFrame:
    """Clean a materialised dataset using statistics fitted on its labelled players."""
    return (cleaner or Cleaner()).fit(filter_labelled(dataset)).transform(dataset)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialise the cleaned model features for labelled players."""
    return materialize(
        cleaned(materialise_training_dataset(spark, data_dir, MODEL_RANGES))
    )


def filter_players_with_profile(
    spark: SparkSession, data_dir: str, players_df: DataFrame
) -> DataFrame:
    """Filter to players with a profile and materialise the result. Weight of evidence is fitted only on these players."""
    profile_ids_df = (
        read_table(spark, data_dir, "raw_profiles").select(USER_ID_COL).distinct()
    )
    return materialize(players_df.join(profile_ids_df, USER_ID_COL, "left_semi"))


def pack_means_into_arrays(dataset: DataFrame) -> DataFrame:
    """Replace each range's `<measure>_<range>` columns with one `means_<range>` array, placed after all other columns."""
    range_suffixes = [
        name.removeprefix(f"{MEASURES[0]}_")
        for name in dataset.columns
        if family(name) == MEASURES[0]
    ]
    array_exprs = [
        f"{double_array_sql(f'{measure}_{suffix}' for measure in MEASURES)} AS means_{suffix}"
        for suffix in range_suffixes
    ]
    return dataset.selectExpr(
        *[quote(name) for name in dataset.columns if family(name) not in MEASURES],
        *array_exprs,
    )


def pad_missing_ranges(dataset: DataFrame, range_count: int) -> DataFrame:
    """Add null mean columns for any of the ranges 1 to `range_count` missing from the dataset."""
    expected_cols = [
        f"{measure}_{range_number}"
        for range_number in range(1, range_count + 1)
        for measure in MEASURES
    ]
    return dataset.selectExpr(
        "*",
        *[
            f"double(NULL) AS {name}"
            for name in expected_cols
            if name not in dataset.columns
        ],
    )


def reorder_columns(
    df: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()
) -> DataFrame:
    """Move the `first` columns to the front and the `last` columns to the end."""
    other_cols = [name for name in df.columns if name not in (*first, *last)]
    return df.selectExpr(*map(quote, [*first, *other_cols, *last]))
