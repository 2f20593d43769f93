"""Profile, drop and impute missing values. A value is missing if it is null or a floating-point NaN."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.names import quoted, sql_double, string_array_literal
from tablewright.functions.numbers import is_finite_sql, percent
from tablewright.operators.columns import columns_of_type


@dataclass(frozen=True)
class DropPolicy:
    """Row filter that requires `at_least` non-missing values in `columns` (all of them by default)."""

    columns: Sequence[str]
    at_least: int | None = None

    def keeps(self, df: DataFrame) -> Column:
        """Return a predicate that is true for the rows of `df` to keep."""
        presence_sql = ", ".join(_is_present_sql(df, self.columns))
        min_present = len(self.columns) if self.at_least is None else self.at_least
        return expr(
            f"size(array_remove(array({presence_sql}), false)) >= {min_present}"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that satisfy this policy."""
        return df.filter(self.keeps(df))


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of null and missing values per column in a single pass."""
    null_counts_sql = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    missing_counts_sql = ", ".join(
        f"count_if(NOT {is_present})" for is_present in _is_present_sql(df, df.columns)
    )
    totals_df = df.selectExpr(
        "count(*) AS total",
        f"array({null_counts_sql}) AS nulls",
        f"array({missing_counts_sql}) AS missing",
    )
    return totals_df.select(
        "total",
        inline(arrays_zip(string_array_literal(df.columns), "nulls", "missing")).alias(
            "column_name", "null_count", "missing_count"
        ),
    ).select(
        "column_name",
        "null_count",
        percent("null_count", "total").alias("null_percent"),
        "missing_count",
        percent("missing_count", "total").alias("missing_percent"),
    )


def compute_drop_impact(
    df: DataFrame, policies: Mapping[str, DropPolicy | Column]
) -> DataFrame:
    """Count the rows that each policy or filter predicate would drop if applied alone, in a single pass."""
    drop_counts = [
        struct(
            lit(name).alias("policy"),
            (
                count("*")
                - count_if(rule.keeps(df) if isinstance(rule, DropPolicy) else rule)
            ).alias("dropped_rows"),
        )
        for name, rule in policies.items()
    ]
    return (
        df.agg(count("*").alias("total_rows"), array(*drop_counts).alias("losses"))
        .select("total_rows", inline("losses"))
        .select(
            "policy",
            "total_rows",
            "dropped_rows",
            percent("dropped_rows", "total_rows").alias("dropped_percent"),
        )
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for rows usable as model input: none of `columns` is null, NaN or infinite."""
    float_columns = set(columns_of_type(df, FloatType, DoubleType))
    predicates = [
        is_finite_sql(name) if name in float_columns else f"{quoted(name)} IS NOT NULL"
        for name in columns
    ]
    return expr(" AND ".join(predicates))


def filter_complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no null, NaN or infinite values in `columns` (all columns by default)."""
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def nullify_infinities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace non-finite values in numeric columns with null so they are imputed like other missing values."""
    return df.withColumns(
        {
            name: expr(f"if({is_finite_sql(name)}, {quoted(name)}, NULL)")
            for name in columns
        }
    )


def compute_column_means(
    df: DataFrame, columns: Sequence[str], if_empty: float | None = None
) -> dict[str, float | None]:
    """Compute the mean of each column's non-missing values in a single pass, using `if_empty` if there are none."""
    means = df.selectExpr(
        *(f"avg({_number_or_null_sql(name)})" for name in columns)
    ).first()
    return {
        name: if_empty if mean is None else mean
        for name, mean in zip(columns, means, strict=True)
    }


def fill_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the columns in `fill_values` to double and replace their missing values with the given value."""
    fill_literals = {
        name: "NULL" if value is None else sql_double(value)
        for name, value in fill_values.items()
    }
    return df.withColumns(
        {
            name: expr(f"coalesce({_number_or_null_sql(name)}, {literal})")
            for name, literal in fill_literals.items()
        }
    )


def fill_mean(
    df: DataFrame, columns: Sequence[str], if_empty: float | None = None
) -> DataFrame:
    """Impute missing values with the unrounded column mean, or with `if_empty` if all values are missing."""
    return fill_numeric_columns(df, compute_column_means(df, columns, if_empty))


def _number_or_null_sql(name: str) -> str:
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def _is_present_sql(df: DataFrame, columns: Sequence[str]) -> list[str]:
    float_columns = set(columns_of_type(df, FloatType, DoubleType))
    return [
        f"({quoted(name)} IS NOT NULL"
        + (f" AND NOT isnan({quoted(name)}))" if name in float_columns else ")")
        for name in columns
    ]
