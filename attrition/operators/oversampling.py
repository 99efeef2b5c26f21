"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002) on rows of id, label and feature array."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from attrition.columns import LABEL_COL, USER_ID_COL, VECTOR_COL
from attrition.functions.draws import DEFAULT_SEED, random_index, uniform
from attrition.operators.neighbours import NEIGHBOUR, RANK, find_nearest_neighbours
from attrition.operators.records import skew_aware_join
from attrition.operators.running_totals import with_row_index
from attrition.operators.splits import count_by_class
from attrition.runtime import materialize, create_small_dataframe, run_concurrently

SYNTHETIC_COL = "synthetic"

_SAMPLES_PER_TASK = 250_000
_SYNTHETIC_SCHEMA = f"""
    synthetic_id STRING, {LABEL_COL} INT, base_id STRING, {NEIGHBOUR} STRING, weight DOUBLE, {VECTOR_COL} ARRAY<DOUBLE>"""


@dataclass(frozen=True)
class Oversampling:
    """Settings for oversampling the minority class to `ratio` times the majority; a ratio of 0 disables it.

    Exact neighbour search takes up to quadratic time. For a minority class with millions of rows, set a
    `tolerance` such as 0.05, which allows neighbours to be that fraction further away on average.
    """

    ratio: float = 0.3
    neighbours: int = 5
    seed: int = DEFAULT_SEED
    tolerance: float = 0.0

    def shortfall(self, class_counts: dict[int, int]) -> int:
        """Return the number of synthetic rows to add, or 0 if there are fewer than two minority rows to interpolate."""
        minority_count, majority_count = sorted(class_counts.values())
        return (
            max(
                0,
                math.floor(Fraction(str(self.ratio)) * majority_count) - minority_count,
            )
            if minority_count > 1
            else 0
        )


def get_minority_label(class_counts: dict[int, int]) -> int:
    """Return the label of the smaller class, or the churned label on a tie."""
    return 1 if class_counts[1] <= class_counts[0] else 0


def filter_minority_class(df: DataFrame) -> DataFrame:
    return df.filter(col(LABEL_COL) == get_minority_label(count_by_class(df)))


def generate_synthetic_rows(
    df: DataFrame,
    config: Oversampling = Oversampling(),
    class_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Generate minority rows by randomly interpolating between a random player and one of their nearest neighbours.

    Features should be scaled, since the distance weights them equally. Pass `class_counts` to avoid recounting.
    """
    spark = df.sparkSession
    class_counts = class_counts or count_by_class(df)
    minority_label = get_minority_label(class_counts)
    num_synthetic = config.shortfall(class_counts)
    if num_synthetic == 0:
        return create_small_dataframe(spark, [], _SYNTHETIC_SCHEMA)

    minority_df = materialize(
        df.filter(col(LABEL_COL) == minority_label).select(USER_ID_COL, VECTOR_COL)
    )
    indexed_df, neighbours_df = run_concurrently(
        lambda: with_row_index(
            minority_df.select(USER_ID_COL), "position", [USER_ID_COL]
        ),
        lambda: find_nearest_neighbours(
            minority_df, config.neighbours, tolerance=config.tolerance, seed=config.seed
        ),
    )
    num_neighbours = min(config.neighbours, class_counts[minority_label] - 1)
    draws_df = spark.range(
        num_synthetic, numPartitions=math.ceil(num_synthetic / _SAMPLES_PER_TASK)
    ).select(
        concat(lit("synthetic:"), "id").alias("synthetic_id"),
        random_index(class_counts[minority_label], config.seed, "base", "id").alias(
            "position"
        ),
        (random_index(num_neighbours, config.seed, "neighbour", "id") + 1)
        .cast("int")
        .alias(RANK),
        uniform(config.seed, "weight", "id").alias("weight"),
    )
    pairs_df = (
        draws_df.join(indexed_df, "position")
        .join(neighbours_df, [USER_ID_COL, RANK])
        .join(minority_df.toDF(USER_ID_COL, "start"), USER_ID_COL)
    )
    # Players with identical features share the same few neighbours, which skews the join key.
    return skew_aware_join(
        pairs_df, minority_df.toDF(NEIGHBOUR, "stop"), [NEIGHBOUR]
    ).selectExpr(
        "synthetic_id",
        f"{minority_label} AS {LABEL_COL}",
        f"string({USER_ID_COL}) AS base_id",
        f"string({NEIGHBOUR}) AS {NEIGHBOUR}",
        "weight",
        f"zip_with(start, stop, (a, b) -> a + weight * (b - a)) AS {VECTOR_COL}",
    )


def oversample_minority(
    df: DataFrame,
    config: Oversampling = Oversampling(),
    class_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Return the union of the original and synthetic rows, flagged by the `synthetic` column."""
    original_df = df.selectExpr(
        f"string({USER_ID_COL}) AS {USER_ID_COL}",
        f"int({LABEL_COL}) AS {LABEL_COL}",
        VECTOR_COL,
        f"false AS {SYNTHETIC_COL}",
    )
    synthetic_df = generate_synthetic_rows(df, config, class_counts)
    return original_df.unionByName(
        synthetic_df.selectExpr(
            f"synthetic_id AS {USER_ID_COL}",
            LABEL_COL,
            VECTOR_COL,
            f"true AS {SYNTHETIC_COL}",
        )
    )


def summarise_class_balance(balanced_df: DataFrame) -> DataFrame:
    """Return the row count and share of each class before and after oversampling."""
    counts_df = balanced_df.groupBy(LABEL_COL).agg(
        count_if(~col(SYNTHETIC_COL)).alias("rows_before"),
        count_if(SYNTHETIC_COL).alias("rows_added"),
        count("*").alias("rows_after"),
    )
    global_window = Window.partitionBy()
    return counts_df.withColumns(
        {
            "share_before": col("rows_before")
            / F.sum("rows_before").over(global_window),
            "share_after": col("rows_after") / F.sum("rows_after").over(global_window),
        }
    )
