"""Weight of evidence (WoE) queries. Bins are fitted on labelled players who have a profile."""

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import filter_labelled
from attrition.features.binning import MAX_BINS, edge_table
from attrition.features.encoding import EvidenceEncoder
from attrition.features.evidence import Evidence
from attrition.plans.common import (
    pack_means_into_arrays,
    filter_players_with_profile,
    build_raw_dataset,
)
from attrition.runtime import materialize
from attrition.selection.ranking import select_by_information_value


def monotonic_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each numeric feature's finest equal-frequency binning with a monotonic churn rate."""
    return edge_table(spark, _build_evidence(spark, data_dir).binnings)


def woe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WoE table for numeric features."""
    return _build_evidence(spark, data_dir).numeric_bins()


def woe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WoE table for string and binary features."""
    # Two bins are enough to detect which numeric features have only two distinct values.
    return _build_evidence(spark, data_dir, max_bins=2).categorical_bins()


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bins of all features as one scorecard table, used for information values and WoE encoding."""
    return _build_evidence(spark, data_dir).all_bins()


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's information value and whether it is predictive without being suspiciously high."""
    return select_by_information_value(
        _build_evidence(spark, data_dir).information_values()
    )


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every player's feature values with the WoE of their bins."""
    dataset = materialize(build_raw_dataset(spark, data_dir))
    return pack_means_into_arrays(
        EvidenceEncoder()
        .fit(filter_players_with_profile(spark, data_dir, filter_labelled(dataset)))
        .transform(dataset)
    )


def _build_evidence(
    spark: SparkSession, data_dir: str, max_bins: int = MAX_BINS
) -> Evidence:
    return Evidence(
        filter_players_with_profile(
            spark, data_dir, filter_labelled(build_raw_dataset(spark, data_dir))
        ),
        max_bins=max_bins,
    )
