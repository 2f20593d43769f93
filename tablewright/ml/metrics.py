"""Evaluation metrics, defined as aggregate expressions so that one pass can score any number of models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from tablewright.functions.names import ColumnOrName, column
from tablewright.functions.numbers import is_finite, percent, ratio_or_zero
from tablewright.operators.ordering import add_prefix_sum
from tablewright.runtime.workspace import checkpoint

# An aggregate over a label column and a prediction column.
Metric = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Objective:
    """The metric to optimize during hyperparameter tuning."""

    measure: Metric
    larger_is_better: bool


def row_count(label: Column, prediction: Column) -> Column:
    """Count the rows with a non-null label."""
    return count(label)


def correct(label: Column, prediction: Column) -> Column:
    """Return the number of correct predictions, or null if there are no predictions."""
    return F.sum((label == prediction).cast("int"))


def accuracy(label: Column, prediction: Column) -> Column:
    """Return the percentage of correct predictions, or null if there are no predictions."""
    return percent(correct(label, prediction), count(label))


def confusion_count(actual: int, predicted: int) -> Metric:
    """Return a metric that counts one cell of the confusion matrix."""
    return lambda label, prediction: count_if(
        (label == actual) & (prediction == predicted)
    )


def positive_f1(label: Column, prediction: Column) -> Column:
    """Return the F1 score for label 1, or 0 if it is undefined."""
    return ratio_or_zero(
        2 * confusion_count(1, 1)(label, prediction),
        count_if(label == 1) + count_if(prediction == 1),
    )


def rmse(label: Column, prediction: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(F.pow(prediction - label, 2)))


def r_squared(label: Column, prediction: Column) -> Column:
    """Return R-squared (1 - MSE / population variance of the label), or null for a constant label."""
    return 1 - try_divide(avg(F.pow(prediction - label, 2)), var_pop(label))


MAXIMIZE_ACCURACY = Objective(accuracy, larger_is_better=True)
MAXIMIZE_POSITIVE_F1 = Objective(positive_f1, larger_is_better=True)
MINIMIZE_RMSE = Objective(rmse, larger_is_better=False)


def residuals(label: ColumnOrName, prediction: ColumnOrName) -> list[Column]:
    """Return the per-row `difference` (prediction minus label) and `difference_percent` (relative to the label)."""
    difference = column(prediction) - column(label)
    return [
        difference.alias("difference"),
        percent(difference, label).alias("difference_percent"),
    ]


def classification_report(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName
) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 for each observed label, plus the overall accuracy.

    An extra 'weighted' row averages the four metrics, weighted by `label_rows`. Division by zero yields 0.
    """
    confusion_df = checkpoint(
        df.groupBy(
            column(label).cast("string").alias("actual"),
            column(prediction).cast("string").alias("predicted"),
        )
        .agg(count("*").alias("n"))
        .filter(col("actual").isNotNull())
        .withColumn("hits", expr("if(actual = predicted, n, 0)"))
    )
    total, num_correct = (
        confusion_df.select(F.sum(name)).scalar() for name in ("n", "hits")
    )
    counts_df = (
        confusion_df.selectExpr(
            "stack(2, actual, n, hits, 0L, predicted, 0L, 0L, n) AS (label, rows, tp, claimed)"
        )
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "tp", "claimed")))
        .filter(col("rows") > 0)
    )
    support = col("rows")
    tp = col("tp")
    num_predicted = col("claimed")
    metrics = {
        "precision": ratio_or_zero(tp, num_predicted),
        "recall": ratio_or_zero(tp, support),
        "false_positive_rate": ratio_or_zero(num_predicted - tp, total - support),
        "f1": ratio_or_zero(2 * tp, support + num_predicted),
    }
    per_label_df = counts_df.select(
        "label",
        support.alias("label_rows"),
        *(m.alias(name) for name, m in metrics.items()),
    )
    weight = col("label_rows")
    weighted_df = per_label_df.agg(
        lit("weighted"),
        coalesce(F.sum(weight), lit(0)),
        *(ratio_or_zero(F.sum(weight * col(name)), F.sum(weight)) for name in metrics),
    )
    return per_label_df.union(weighted_df).withColumn(
        "accuracy", ratio_or_zero(num_correct, total)
    )


def area_under_roc(
    df: DataFrame, is_positive: Column, score: ColumnOrName
) -> DataFrame:
    """Return one row with the `positives` and `negatives` counts and the exact `auc` (null if either count is 0).

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    It is computed from counts per distinct score, so it needs neither a cross join nor binning.
    """
    counts_df = (
        df.filter(is_positive.isNotNull() & is_finite(score))
        .groupBy(column(score).alias("score"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative_df = add_prefix_sum(
        counts_df, [col("score")], col("negatives"), "negatives_below"
    )
    positives, negatives = (
        coalesce(F.sum(name), lit(0)) for name in ("positives", "negatives")
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    return cumulative_df.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )
