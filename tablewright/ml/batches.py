"""Matrix arithmetic on Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablewright import ml

# Pickle this package's numerical functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(ml)


def lists_to_matrix(lists: pa.Array, width: int = -1) -> np.ndarray:
    """Convert equal-length numeric lists to matrix rows. `width` is required only if the input may be empty."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def map_matrix(values: Column, function: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix-to-matrix function to a column of equal-length arrays of doubles."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return matrix_to_lists(function(lists_to_matrix(batch)))

    return arrow_udf(apply_to_batch, "array<double>")(values)
