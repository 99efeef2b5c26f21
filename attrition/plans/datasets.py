"""Queries that build the wide per-player dataset from the extract."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import (
    ANCHOR_DATE_COL,
    LINE_NUMBER_COL,
    USER_ID_COL,
    filter_labelled,
)
from attrition.jobs.extraction import store_datasets, store_train_and_test
from attrition.operators import dataset
from attrition.operators.dataset import StaticRows
from attrition.operators.lookback import (
    get_anchor_date_bounds,
    ranges_from_bounds,
    build_period_ranges,
)
from attrition.operators.splits import TRAIN
from attrition.plans.common import (
    reorder_columns,
    pack_means_into_arrays,
    pad_missing_ranges,
    build_raw_dataset,
)
from attrition.runtime import materialize, new_work_dir
from attrition.sources.tables import read_feature_sources, read_table

PREVIEW_ROWS = 5
AUTO_RANGE_COUNT = 4


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per player with the sample columns, first profile and weekly means of every log measure."""
    return pack_means_into_arrays(build_raw_dataset(spark, data_dir))


def preview_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's first rows by player id. The limit is applied first, so only those players' logs are aggregated."""
    preview_players_df = materialize(
        read_table(spark, data_dir, "raw_sample")
        .orderBy(USER_ID_COL)
        .limit(PREVIEW_ROWS)
    )
    return pack_means_into_arrays(
        dataset.build_dataset(preview_players_df, read_feature_sources(spark, data_dir))
    )


def build_dataset_listed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per profile of each sampled player over explicit ranges, and write the train and test sets."""
    ranges = ranges_from_bounds([(1, 7), (8, 14), (15, 21), (22, 28)])
    sample_df = read_table(spark, data_dir, "raw_sample")
    sources = read_feature_sources(spark, data_dir)
    dataset_df = dataset.build_dataset(sample_df, sources, ranges, StaticRows.MATCHED)
    stored_df = store_train_and_test(
        dataset_df, new_work_dir(spark, "datasets"), compression="none"
    )
    return reorder_columns(pack_means_into_arrays(stored_df), first=[LINE_NUMBER_COL])


def build_dataset_auto_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training dataset, with all profiles, over four ranges sized by the span of the anchor dates."""
    sample_df = filter_labelled(read_table(spark, data_dir, "raw_sample"))
    ranges = build_period_ranges(*get_anchor_date_bounds(sample_df), AUTO_RANGE_COUNT)
    train_df = materialize(
        dataset.build_dataset(
            sample_df, read_feature_sources(spark, data_dir), ranges, StaticRows.EVERY
        )
    )
    store_datasets({TRAIN: train_df}, new_work_dir(spark, "datasets"))
    padded_df = pad_missing_ranges(train_df, AUTO_RANGE_COUNT).selectExpr(
        "*", f"{ranges[0].last} AS range_days"
    )
    return reorder_columns(
        pack_means_into_arrays(padded_df),
        first=[USER_ID_COL, LINE_NUMBER_COL, "range_days"],
    )


def lookback_overlapping_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's match measures over the last 3, 7, 14 and 28 days up to their anchor date."""
    anchors_df = read_table(spark, data_dir, "raw_sample").select(
        USER_ID_COL, ANCHOR_DATE_COL
    )
    ranges = ranges_from_bounds([(1, 3), (1, 7), (1, 14), (1, 28)])
    return dataset.build_dataset(
        anchors_df, {"sessions": read_table(spark, data_dir, "raw_sessions")}, ranges
    )
