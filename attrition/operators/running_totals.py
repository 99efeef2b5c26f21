"""Distributed prefix sums and row indices for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from attrition.runtime import materialize


def with_prefix_sums(
    df: DataFrame,
    weights: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per named weight with its exclusive prefix sum (the sum of preceding rows) within each group.

    Rows are range-partitioned evenly in sort order and checkpointed to keep their partition ids stable.
    The window then runs per partition, offset by the total of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    offset_cols = {name: f"_carried_{index}" for index, name in enumerate(weights)}
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        *[F.sum(weights[name]).alias(offset_cols[name]) for name in weights]
    )
    offsets_df = totals_df.withColumns(
        {
            offset_col: _sum_preceding_rows(col(offset_col), by, ["_slice"])
            for offset_col in offset_cols.values()
        }
    )
    prefix_sums = [
        (
            col(offset_cols[name])
            + _sum_preceding_rows(weights[name], partition_keys, order_by)
        ).alias(name)
        for name in weights
    ]
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, *prefix_sums
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `with_prefix_sums` to a single weight."""
    return with_prefix_sums(df, {output_col: weight}, order_by, by)


def with_row_index(
    df: DataFrame, output_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based index within its group."""
    return with_prefix_sum(df, output_col, lit(1), order_by, by)


def _sum_preceding_rows(
    weight: Column, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))
