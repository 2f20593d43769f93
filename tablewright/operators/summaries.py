"""Typed summary statistics for tables and columns. The number of passes is independent of the column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from tablewright.functions.names import column, quoted
from tablewright.functions.numbers import finite_or_null
from tablewright.operators.columns import (
    columns_of_type,
    stack_finite_values,
    restore_column_names,
    numeric_columns,
    stack,
)
from tablewright.operators.joins import append
from tablewright.operators.quantiles import (
    group_for_sketching,
    interpolated_quantile,
    compute_cumulative_counts,
    quantile_sketch,
)
from tablewright.sources.tables import create_literal_table

# A transform is recommended when a column's absolute population skewness exceeds this value.
SKEWNESS_THRESHOLD = 1.0
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def get_table_shapes(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and `column_count` for each `table_name`."""
    shape_dfs = (
        df.agg(lit(name), F.count("*"), lit(len(df.columns)))
        for name, df in tables.items()
    )
    empty_df = create_literal_table(
        spark, [], "table_name string, row_count bigint, column_count int"
    )
    return append(empty_df, *shape_dfs)


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the `row_count` for each combination of values in `columns`, treating null as a distinct value."""
    return df.groupBy(*map(column, columns)).agg(F.count("*").alias("row_count"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and population skewness of each `feature`'s finite values."""
    min_value = F.min("value")
    max_value = F.max("value")
    stats_df = (
        stack_finite_values(df, columns)
        .groupBy("position")
        .agg(
            F.count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            when(min_value < max_value, finite_or_null(F.skewness("value"))).alias(
                "skewness"
            ),
        )
    )
    return restore_column_names(stats_df, columns, "feature").fillna(0, "value_count")


def profile_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend `describe` with the recommended transform (`calls_for`: 'log', 'exp' or 'none') and `has_negative`."""
    skewness = col("skewness")
    return describe(df, columns).withColumns(
        {
            "calls_for": when(skewness > SKEWNESS_THRESHOLD, "log")
            .when(skewness < -SKEWNESS_THRESHOLD, "exp")
            .otherwise("none"),
            "has_negative": coalesce(col("min_value") < 0, lit(False)),
        }
    )


def summarize_integers(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = (25, 75)
) -> DataFrame:
    """Compute exact statistics for each integer `measure`, including its distinct count and percentiles (`p25`, ...).

    The table is scanned once to build per-value counts; all statistics are derived from those.
    """
    counts_df = compute_cumulative_counts(stack(df, columns, "bigint").dropna())
    value, count = col("value"), col("count")
    exact_sum = F.sum(value.cast("decimal(19, 0)") * count.cast("decimal(18, 0)"))
    totals_df = counts_df.groupBy("position").agg(
        F.sum(count).alias("total"),
        F.min(value).cast("decimal(19, 0)").alias("least"),
        exact_sum.alias("sum"),
    )
    total, min_value = col("total"), col("least")
    # Shift by the minimum to avoid precision loss when large values are close together.
    deviation = (value - min_value).cast("double") - (
        col("sum") - min_value * total
    ).cast("double") / total
    summary_df = (
        counts_df.join(
            broadcast(totals_df), "position"
        )  # Safe to broadcast: one row per column.
        .groupBy("position")
        .agg(
            F.sum(count).alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.max(col("sum").cast("double") / total).alias("mean_value"),
            sqrt(
                try_divide(F.sum(count * deviation * deviation), F.sum(count) - 1)
            ).alias("stddev_value"),
            F.min(value).alias("min_value"),
            *(
                interpolated_quantile(percentile / 100, total).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max(value).alias("max_value"),
        )
    )
    return restore_column_names(summary_df, columns, "measure").fillna(
        0, ["value_count", "distinct_count"]
    )


def validate_columns(df: DataFrame) -> DataFrame:
    """Profile newly loaded data: each column's inferred type (`kind`), non-null count (`filled`) and numeric range.

    `kind` is 'integer' if all values are whole numbers, 'number' for other numeric columns, and 'text' otherwise.
    Strings count as numeric only if they are base-10 numeric literals. Quartiles are approximate.
    """
    string_names = map(quoted, columns_of_type(df, StringType))
    numeric_names = map(quoted, numeric_columns(df))
    value_exprs = dict.fromkeys(map(quoted, df.columns), "NULL") | {
        name: name for name in numeric_names
    }
    value_exprs |= {
        name: f"if({name} RLIKE r'{_NUMBER_PATTERN}', {name}, NULL)"
        for name in string_names
    }
    cells_sql = ", ".join(
        f"struct({name} IS NOT NULL AS filled, double({expr}) AS value)"
        for name, expr in value_exprs.items()
    )
    value = col("cell.value")
    is_numeric = F.count(value) == count_if("cell.filled")
    is_integer = when(is_numeric, bool_and(value % 1 == 0))
    quartiles = quantile_sketch(value, [0.25, 0.75])
    range_stats = {
        "min_value": F.min(value),
        "p25": quartiles[0],
        "p75": quartiles[1],
        "max_value": F.max(value),
    }
    profile_df = group_for_sketching(
        df.selectExpr(f"posexplode(array({cells_sql})) AS (position, cell)")
    ).agg(
        when(is_integer, "integer").when(~is_integer, "number").alias("kind"),
        F.count("*").alias("row_count"),
        count_if("cell.filled").alias("filled"),
        *(when(is_numeric, stat).alias(name) for name, stat in range_stats.items()),
    )
    return restore_column_names(profile_df, df.columns, "column_name").fillna(
        {"kind": "text", "row_count": 0, "filled": 0}
    )
