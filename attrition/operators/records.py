"""Skew-aware joins, deduplication, sampling and unions."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join that lets Spark split a hot key of `fact_df` across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A side that was just grouped or joined on the same
    key prevents this. Null-safe keys are partitioned differently, which forces a new shuffle on both sides.
    """
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return fact_df.join(
        lookup_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key in the given order.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return all rows with the latest `timestamp_col` for each key, treating null as the latest.

    The number of ties is unbounded, and a ranking window would send them all to a single task.
    An aggregation followed by a skew-aware join lets Spark split them.
    """
    timestamp = col(timestamp_col)
    latest_df = df.groupBy(*key_cols).agg(
        when(bool_and(timestamp.isNotNull()), F.max(timestamp)).alias(timestamp_col)
    )
    return skew_aware_join(df, latest_df, [*key_cols, timestamp_col], "left_semi")


def sample_by_hash(df: DataFrame, sample_size: int, row_hash: Column) -> DataFrame:
    """Return up to `sample_size` rows with the smallest 64-bit hashes. The input is scanned twice.

    Rows are prefiltered just above the expected hash cutoff, so only about `sample_size` rows reach a single task.
    """
    fraction = min(
        (sample_size + 8 * math.sqrt(sample_size) + 32) / max(df.count(), 1), 1
    )
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_name(
    dfs_by_name: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Apply `union_by_name`, adding a leading column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs_by_name.items()
    )
