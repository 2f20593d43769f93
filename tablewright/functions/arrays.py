"""Row-level array expressions that require no shuffle."""

import re
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    concat,
    expr,
    get,
    lit,
    nullif,
    size,
    sort_array,
    split,
    trim,
)

from tablewright.functions.names import ColumnOrName, column, quoted


def pieces(text: ColumnOrName, separator: str) -> Column:
    """Split `text` on a literal separator and drop empty strings."""
    return array_remove(split(column(text), re.escape(separator)), "")


def get_delimited_field(text: ColumnOrName, separator: str, index: int) -> Column:
    """Return the trimmed field at zero-based `index` of delimited `text`, or null if it is blank or missing."""
    return nullif(trim(get(split(column(text), re.escape(separator)), index)), lit(""))


def sort_and_join(items: ColumnOrName, separator: str) -> Column:
    """Sort the items in ascending order and join them into a single string."""
    return array_join(sort_array(column(items)), separator)


def pad_array(items: ColumnOrName, length: int, fill_value: Column) -> Column:
    """Right-pad the array to `length` with `fill_value`. Longer arrays are not truncated."""
    return concat(column(items), array_repeat(fill_value, length - size(column(items))))


def remove_nan(values: ColumnOrName) -> Column:
    """Remove NaN elements, which Spark would otherwise sort above every number."""
    return array_remove(column(values), float("nan"))


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum, ignoring null and NaN, or null if no other values exist."""
    return (array_position(column(values), array_max(remove_nan(values))) - 1).cast(
        "int"
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return expr(
        f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)})"
    )


def to_dense_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a dense vector. The columns must not contain nulls."""
    return array_to_vector(to_double_array(columns))
