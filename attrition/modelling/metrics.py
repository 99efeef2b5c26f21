"""Exact evaluation metrics for churn predictions. Class 1 is the positive class throughout.

A metric maps the label, prediction and probability columns to an aggregate expression,
so it can be computed for any number of groups in a single pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
)

from attrition.columns import (
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
    filter_labelled,
)
from attrition.functions.numeric import safe_divide, sum_or_zero
from attrition.operators.running_totals import with_prefix_sum, with_prefix_sums
from attrition.runtime import materialize

Metric = Callable[[Column, Column, Column], Column]

_PROBABILITY_EPSILON = 1e-15


def accuracy(label: Column, predicted: Column, probability: Column) -> Column:
    return avg((label == predicted).cast("int"))


def f1(label: Column, predicted: Column, probability: Column) -> Column:
    return safe_divide(2 * F.sum(label * predicted), F.sum(label + predicted))


def negative_brier_score(
    label: Column, predicted: Column, probability: Column
) -> Column:
    """Return the mean squared error of the probability, negated so that higher is better."""
    return -avg((probability - label) * (probability - label))


def aggregate(metric: Metric) -> Column:
    """Build a metric's aggregate expression from the standard label, prediction and probability columns."""
    return metric(col(LABEL_COL), col(PREDICTION_COL), col(PROBABILITY_COL))


def evaluate(scored_df: DataFrame, metric: Metric = f1) -> float:
    return scored_df.agg(aggregate(metric)).first()[0]


def with_f1(scored_df: DataFrame) -> DataFrame:
    """Add the overall F1 score as a constant column."""
    scored_df = materialize(scored_df)
    return scored_df.withColumn("f1", lit(evaluate(scored_df)))


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1, log loss and ROC AUC, overall or per group.

    Rows are pre-aggregated by probability. The AUC is exact, with ties counted as half. It requires
    the number of retained players below each probability, computed as a distributed prefix sum.
    """
    churned = col("churned")
    retained = col("retained")
    predicted_churn = col(PREDICTION_COL) == 1
    counts_df = scored_df.groupBy(*by, PROBABILITY_COL).agg(
        count_if(col(LABEL_COL) == 1).alias("churned"),
        count_if(col(LABEL_COL) == 0).alias("retained"),
        count_if((col(LABEL_COL) == 1) & predicted_churn).alias("hits"),
        count_if((col(LABEL_COL) == 0) & predicted_churn).alias("false_alarms"),
    )
    clipped = least(
        greatest(col(PROBABILITY_COL), lit(_PROBABILITY_EPSILON)),
        lit(1 - _PROBABILITY_EPSILON),
    )
    loss = -churned * log(clipped) - retained * log(1 - clipped)
    totals_df = (
        with_prefix_sum(counts_df, "retained_below", retained, [PROBABILITY_COL], by)
        .groupBy(*by)
        .agg(
            sum_or_zero("hits").alias("tp"),
            sum_or_zero("false_alarms").alias("fp"),
            sum_or_zero(churned - col("hits")).alias("fn"),
            sum_or_zero(retained - col("false_alarms")).alias("tn"),
            try_divide(F.sum(loss), F.sum(churned + retained)).alias("log_loss"),
            _roc_auc(churned, retained, col("retained_below")).alias("roc_auc"),
        )
    )
    ratios = _confusion_ratios()
    return totals_df.withColumns(ratios).select(
        *by, "tp", "fp", "fn", "tn", *ratios, "log_loss", "roc_auc"
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one row per distinct probability threshold.

    Churn is predicted at or above the threshold. `is_best` marks the maximum F1, with ties going to the
    highest threshold. `roc_auc` and `average_precision` summarise the curves and are null if a class they
    require is missing. Unlabelled players are ignored. There can be as many thresholds as players, so the
    counts are computed as distributed prefix sums.
    """
    churned = col("churned")
    retained = col("players") - col("churned")
    by_threshold = filter_labelled(scored_df).groupBy(
        col(PROBABILITY_COL).alias("threshold")
    )
    counts_df = by_threshold.agg(
        count("*").alias("players"), count_if(col(LABEL_COL) == 1).alias("churned")
    )
    cumulative_df = materialize(
        with_prefix_sums(counts_df, {"fn": churned, "tn": retained}, ["threshold"])
    )
    total_churned, total_retained = cumulative_df.agg(
        sum_or_zero(churned), sum_or_zero(retained)
    ).first()
    curve_df = cumulative_df.selectExpr(
        *counts_df.columns,
        f"{total_churned} - fn AS tp",
        f"{total_retained} - tn AS fp",
        "fn",
        "tn",
    )
    false_positive_rate = safe_divide(col("fp"), lit(total_retained))
    curve_df = curve_df.withColumns(
        _confusion_ratios() | {"false_positive_rate": false_positive_rate}
    )
    best_threshold, roc_auc, average_precision = curve_df.agg(
        F.max(struct("f1", "threshold"))["threshold"],
        _roc_auc(churned, retained, col("tn")),
        try_divide(F.sum(churned * col("precision")), F.sum(churned)),
    ).first()
    return curve_df.select(
        "*",
        (col("threshold") == lit(best_threshold)).alias("is_best"),
        lit(roc_auc).cast("double").alias("roc_auc"),
        lit(average_precision).cast("double").alias("average_precision"),
    )


def _roc_auc(churned: Column, retained: Column, retained_below: Column) -> Column:
    """Build the ROC AUC aggregate expression from the class counts at each distinct probability."""
    concordant_pairs = churned * (retained_below + retained / 2)
    return try_divide(
        F.sum(concordant_pairs), F.sum(churned).cast("double") * F.sum(retained)
    )


def _confusion_ratios() -> dict[str, Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
