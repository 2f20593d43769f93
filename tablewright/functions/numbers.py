"""Numeric parsing for dirty strings, and safe arithmetic that never raises."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from tablewright.functions.names import ColumnOrName, column, quoted, sql_double

# Match an optional sign, up to 18 digits (to fit in 64 bits) and an optional fraction, allowing surrounding spaces.
_INTEGER_PART_PATTERN = r"\A *([+-]?[0-9]{1,18})(?:[.][0-9]+)? *\z"
_DECIMAL_PATTERN = r"\A *([+-]?[0-9]{1,18}(?:[.][0-9]+)?) *\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse `text` as a bigint, truncating any fraction: ' 12.75' is 12, while '$12', '1,234' and 'n/a' are null."""
    return nullif(regexp_extract(column(text), _INTEGER_PART_PATTERN, 1), lit("")).cast(
        "bigint"
    )


def whole_number_sql(name: str) -> str:
    """Return the SQL equivalent of `whole_number` for the named column."""
    return f"CAST(nullif(regexp_extract({quoted(name)}, r'{_INTEGER_PART_PATTERN}', 1), '') AS BIGINT)"


def decimal_number(text: ColumnOrName) -> Column:
    """Parse `text` like `whole_number`, but return a double that keeps the fractional part."""
    return nullif(regexp_extract(column(text), _DECIMAL_PATTERN, 1), lit("")).cast(
        "double"
    )


def is_finite_sql(name: str) -> str:
    """Return the SQL equivalent of `is_finite` for the named column."""
    return f"abs(CAST({quoted(name)} AS DOUBLE)) <= {sql_double(sys.float_info.max)}"


def is_finite(value: ColumnOrName) -> Column:
    """Check for a finite value: false for infinities and NaN (which Spark sorts above every number), null for null."""
    return F.abs(column(value).cast("double")) <= sys.float_info.max


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast `value` to double, replacing NaN and infinities with null."""
    return when(is_finite(value), column(value).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator`, or null if `denominator` is 0."""
    return try_divide(column(numerator) * 100.0, column(denominator))


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the percentage of two integer expressions, rounded half away from zero to two decimals.

    Uses integer arithmetic because a double cannot distinguish an exact tie such as 1.005 from adjacent values.
    """
    dividend, divisor = (
        f"abs(CAST({operand} AS DECIMAL(30, 0)))"
        for operand in (numerator, denominator)
    )
    basis_points = f"({dividend} * 20000 + {divisor}) DIV nullif({divisor} * 2, 0)"
    return f"CAST(sign({numerator}) * sign({denominator}) AS BIGINT) * ({basis_points}) / 100D"
