"""Helpers for selecting columns by type, casting them and unpivoting them into rows."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, inline, lit, struct
from pyspark.sql.types import DataType, IntegralType, NumericType

from tablewright.functions.dates import parse_date, parse_utc_time
from tablewright.functions.names import column, quoted, string_array_literal
from tablewright.functions.numbers import decimal_number, is_finite, whole_number

_PARSERS = {
    "double": decimal_number,
    "float": decimal_number,
    "date": partial(parse_date, layout="yyyy-M-d"),
    "timestamp": parse_utc_time,
}


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is one of `types`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return columns_of_type(df, NumericType)


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the SQL types in `column_types`. Values that cannot be parsed become null."""
    return df.withColumns(
        {
            name: _parse_column(name, DataType.fromDDL(ddl))
            for name, ddl in column_types.items()
        }
    )


def stack(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows holding the `keep` columns, the index in `columns` (`position`) and the `value`.

    Grouping by `position` then profiles any number of columns in one pass, with a constant-size query plan.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    explode_sql = f"posexplode(CAST(array({values_sql}) AS ARRAY<{value_type}>)) AS (position, value)"
    return df.selectExpr(*map(quoted, keep), explode_sql)


def stack_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns as doubles with `stack`, dropping nulls, NaN and infinities."""
    return stack(df, columns, "double").filter(is_finite("value"))


def restore_column_names(
    stats_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace `position` with the column name. Columns missing from `stats_df` get a row of null statistics."""
    names_df = stats_df.sparkSession.range(0, len(columns), numPartitions=1).select(
        col("id").cast("int").alias("position"),
        string_array_literal(columns)[col("id")].alias(output_col),
    )
    return names_df.join(stats_df, "position", "left").drop("position")


def stack_date_gaps(
    df: DataFrame, keep: Sequence[str], date_cols: Sequence[str]
) -> DataFrame:
    """Return one row per pair of consecutive date columns, with a 1-based `gap_no` and the signed `gap_days`."""
    gaps = [
        struct(
            lit(gap_no).alias("gap_no"),
            datediff(column(end), column(start)).alias("gap_days"),
        )
        for gap_no, (start, end) in enumerate(pairwise(date_cols), start=1)
    ]
    return df.select(*map(column, keep), inline(array(*gaps)))


def _parse_column(name: str, target_type: DataType) -> Column:
    parser = (
        whole_number
        if isinstance(target_type, IntegralType)
        else _PARSERS.get(target_type.typeName(), column)
    )
    return parser(name).try_cast(target_type)
