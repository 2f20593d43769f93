"""Wrap user-defined Python functions as column expressions."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.functions.names import ColumnOrName, column


def apply_function(
    value: ColumnOrName, function: Callable[[Any], Any], result_type: DataType
) -> Column:
    """Apply `function` to each value as a UDF, for logic that built-in expressions do not support.

    The function is never called on nulls, and an integer result that overflows `result_type` becomes null instead
    of wrapping around. Values are transferred in Arrow batches, which preserve the precision of nullable int64.
    """
    arrow_type = to_arrow_type(result_type)
    int_bound = (
        2 ** (arrow_type.bit_width - 1) if pa.types.is_integer(arrow_type) else None
    )

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        results = [None if x is None else function(x) for x in batch.to_pylist()]
        if int_bound is not None:
            results = [
                x if x is not None and -int_bound <= x < int_bound else None
                for x in results
            ]
        return pa.array(results, arrow_type)

    return arrow_udf(apply_to_batch, result_type)(column(value))
