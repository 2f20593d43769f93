"""Approximate and exact quantiles for many columns at once. Null and non-finite values are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    percentile,
    percentile_approx,
    when,
)

from tablewright.functions.names import double_array_sql
from tablewright.operators.columns import stack_finite_values, restore_column_names
from tablewright.operators.ordering import add_prefix_sum

RELATIVE_ERROR = 1e-4
# Row limit for using Spark's `percentile`, which collects a column's distinct values in a single task.
MAX_ROWS_IN_ONE_TASK = 100_000
_MAX_SKETCHES = 8_192


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Compute each `feature`'s `value_count` and `quantiles`, accurate to within `rank_error` of the target ranks."""
    quantiles_df = group_for_sketching(stack_finite_values(df, columns)).agg(
        F.count("*").alias("value_count"),
        quantile_sketch(col("value"), probabilities, rank_error).alias("quantiles"),
    )
    return restore_column_names(quantiles_df, columns, "feature").fillna(
        0, "value_count"
    )


def group_for_sketching(values: DataFrame) -> GroupedData:
    """Coalesce the stacked values and group them by `position`.

    A single task merges all sketches for a column, so input partitions are coalesced to cap the number of sketches.
    """
    return values.coalesce(_MAX_SKETCHES).groupBy("position")


def quantile_sketch(
    value: Column, probabilities: Sequence[float], rank_error: float = RELATIVE_ERROR
) -> Column:
    """Build the aggregate for `approximate_quantiles`, reserving half the error budget for merging partial sketches."""
    return percentile_approx(
        value, expr(double_array_sql(probabilities)), round(2 / rank_error)
    )


def compute_cumulative_counts(values: DataFrame) -> DataFrame:
    """Compute the `count` of each stacked (`position`, `value`) pair and the number of values `below` it."""
    counts_df = values.groupBy("position", "value").count()
    return add_prefix_sum(
        counts_df, [col("value")], col("count"), "below", within=["position"]
    )


def interpolated_quantile(probability: float, total: Column) -> Column:
    """Build an aggregate over `compute_cumulative_counts` for the exact quantile of a column with `total` values."""
    rank = (total - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col("value"))).cast("double")

    lower = value_at(floor(rank))
    upper = value_at(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def exact_quantiles(
    df: DataFrame, value_counts: Mapping[str, int], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles. `value_counts` maps each column to its count of finite values.

    For large tables, a sketch first brackets each quantile. Values outside the brackets are snapped to a bracket
    boundary, which preserves the ranks inside them and leaves only a small fraction of the distinct values to sort.
    """
    columns = [name for name, count in value_counts.items() if count]
    if not columns:
        return {}
    stacked_df = stack_finite_values(df, columns)
    if max(value_counts.values()) <= MAX_ROWS_IN_ONE_TASK:
        quantiles_df = stacked_df.groupBy("position").agg(
            percentile("value", expr(double_array_sql(probabilities)))
        )
    else:
        totals = [value_counts[name] for name in columns]
        total = expr(double_array_sql(totals))[col("position")]
        quantiles_df = (
            compute_cumulative_counts(
                _snap_to_brackets(
                    stacked_df, probabilities, margin=RELATIVE_ERROR + 2 / min(totals)
                )
            )
            .groupBy("position")
            .agg(array(*(interpolated_quantile(p, total) for p in probabilities)))
        )
    return {
        columns[position]: quantiles for position, quantiles in quantiles_df.collect()
    }


def _snap_to_brackets(
    values: DataFrame, probabilities: Sequence[float], margin: float
) -> DataFrame:
    ranks = [
        min(1.0, max(0.0, p + sign * margin))
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    sketch_rows = sorted(
        group_for_sketching(values).agg(quantile_sketch(col("value"), ranks)).collect()
    )
    bounds = [
        f"{double_array_sql(bound)}[position]"
        for bound in zip(*(row[1] for row in sketch_rows), strict=True)
    ]
    brackets = zip(bounds[::2], bounds[1::2], strict=True)
    when_clauses = " ".join(
        f"WHEN value <= {high} THEN greatest(value, {low})" for low, high in brackets
    )
    return values.selectExpr(
        "position", f"CASE {when_clauses} ELSE {bounds[-1]} END AS value"
    )
