"""Approximate statistics from fixed-size sketches, computed in one pass over long-form values.

Every scan task produces one sketch per series. The sketches are merged in two stages, so that no
single task has to merge the output of hundreds of thousands of others.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from attrition.functions.sql_text import literal_array

# Rank error bound of the largest KLL sketch that Spark supports.
MIN_RANK_ERROR = 10 / 65_535

# HyperLogLog sketches of 2^14 registers have a standard error below 1%.
_REGISTER_BITS = 14
_MERGE_GROUPS = 256


def sketch_quantiles(
    long_df: DataFrame, probabilities: Iterable[float], rank_error: float
) -> DataFrame:
    """Compute the exact `row_count`, `value_count`, `min` and `max` and an array of quantile `estimates` per series.

    The sketches are sized to stay within a third of `rank_error`, which is a fraction of the value count.
    """
    if not MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"The rank error must be at least {MIN_RANK_ERROR:.5f} and below 1, got {rank_error}"
        )
    merged_df = _aggregate_in_two_stages(
        long_df,
        row_count=("count(*)", "sum"),
        value_count=("count(value)", "sum"),
        min=("min(value)", "min"),
        max=("max(value)", "max"),
        sketch=(
            f"kll_sketch_agg_double(value, {math.floor(10 / rank_error)})",
            "kll_merge_agg_double",
        ),
    )
    estimates_expr = f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {literal_array(probabilities)}), NULL)"
    return merged_df.selectExpr("*", f"{estimates_expr} AS estimates").drop("sketch")


def sketch_distinct_values(long_df: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and a distinct-count `sketch` for `hll_union_agg` per series of strings."""
    # Prefix the values because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(concat('#', value), {_REGISTER_BITS})"
    return _aggregate_in_two_stages(
        long_df, row_count=("count(*)", "sum"), sketch=(sketch_expr, "hll_union_agg")
    )


def _aggregate_in_two_stages(
    long_df: DataFrame, **aggregations: tuple[str, str]
) -> DataFrame:
    """Compute each SQL aggregate per series and task group, then combine the groups with its merge function."""
    return (
        long_df.withColumn("task_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("series", "task_group")
        .agg(
            *[
                expr(f"{agg_expr} AS {name}")
                for name, (agg_expr, _) in aggregations.items()
            ]
        )
        .groupBy("series")
        .agg(
            *[
                expr(f"{merge_func}({name}) AS {name}")
                for name, (_, merge_func) in aggregations.items()
            ]
        )
    )
