"""Pivot tables with explicit or inferred pivot values. Cells with no matching rows are null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.functions.names import column, make_unique_names, string_array_literal
from tablewright.operators.columns import stack
from tablewright.runtime.bounds import collect_at_most
from tablewright.runtime.workspace import checkpoint


def pivot(
    df: DataFrame,
    group_keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Group by `group_keys` and pivot on `pivot_col`, producing one column per pivot value and metric.

    `aliases` maps each pivot value to its output column name. With multiple metrics, columns are named `alias_metric`.
    """
    pivot_value = when(column(pivot_col).isin(list(aliases)), column(pivot_col))
    wide_df = (
        df.withColumn("_across", pivot_value)
        .groupBy(*map(column, group_keys))
        .pivot("_across", list(aliases))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    suffixes = [f"_{name}" for name in metrics] if len(metrics) > 1 else [""]
    return wide_df.toDF(
        *group_keys,
        *(alias + suffix for alias in aliases.values() for suffix in suffixes),
    )


def dynamic_pivot(
    df: DataFrame, group_keys: Sequence[str], pivot_col: str, metric: Column
) -> DataFrame:
    """Pivot on every distinct non-null value of the string column `pivot_col`, in ascending order.

    Pivot values are read from the checkpointed aggregate, so `df` is computed once. Raises an error if their count
    exceeds `spark.sql.pivotMaxValues`.
    """
    aggregated_df = checkpoint(
        df.groupBy(*map(column, [*group_keys, pivot_col])).agg(metric.alias("_cell"))
    )
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values_df = (
        aggregated_df.select(column(pivot_col))
        .filter(column(pivot_col).isNotNull())
        .distinct()
    )
    pivot_values = sorted(
        value
        for (value,) in collect_at_most(values_df, max_values, f"values of {pivot_col}")
    )
    if not pivot_values:
        return aggregated_df.select(*map(column, group_keys)).distinct()
    return pivot(
        aggregated_df,
        group_keys,
        pivot_col,
        {value: value for value in pivot_values},
        {"cell": F.max("_cell")},
    )


def unpivot(
    wide_df: DataFrame,
    group_keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot to one row per cell, including nulls. The `group_keys` columns must come first, as in `pivot` output."""
    pivot_values = wide_df.columns[len(group_keys) :]
    # Column names come from the data and may differ only in case, so address the columns by position.
    unique_names = make_unique_names(pivot_values, taken=group_keys)
    return stack(
        wide_df.toDF(*group_keys, *unique_names),
        unique_names,
        value_type,
        keep=group_keys,
    ).select(
        *map(column, group_keys),
        string_array_literal(pivot_values)[col("position")].alias(pivot_col),
        col("value").alias(value_col),
    )
