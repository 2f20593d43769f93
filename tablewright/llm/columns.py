"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    element_at,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tablewright.functions.names import ColumnOrName, column, constant
from tablewright.llm.ragged import Ragged, slice_by_weight

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2**21


def to_utf8(text: ColumnOrName) -> Column:
    """Convert `text` to UTF-8 bytes, treating null as empty."""
    return coalesce(column(text).cast("binary"), lit(b""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Convert `text` like `to_utf8`, replacing invalid byte sequences with U+FFFD."""
    return to_utf8(make_valid_utf8(column(text)))


def map_bytes(
    data: Column,
    make_batch_fn: Callable[[], Callable[[Ragged], pa.Array]],
    result_type: str,
) -> Column:
    """Map a binary column to one value per row with an Arrow UDF.

    Each task calls `make_batch_fn` once and applies the returned function to slices of rows.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in slice_by_weight(
                Ragged.from_binary(batch).lengths, SLICE_BYTES
            ):
                yield batch_fn(Ragged.from_binary(batch[row_slice]))
            # Arrow's pool retains freed memory. Release it so NumPy can reuse it and idle workers do not hold it.
            pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, result_type)(data)


def pack_row_struct(df: DataFrame) -> Column:
    """Pack all columns of `df` into a `row` struct to avoid name collisions with an operator's internal columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row_struct(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `new_cols`, which replace any columns of the same name."""
    replaced = {name.lower() for name in new_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in fields),
        *(new_cols[name].alias(name) for name in new_cols),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores as needed to avoid a collision with the columns of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bisect_array(
    items: list, item_type: str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the sorted `items` that satisfy `predicate` by binary search. Matching items must form a prefix."""
    items_col = constant(items, f"array<{item_type}>")
    steps = constant(
        [2**power for power in reversed(range(len(items).bit_length()))], "array<int>"
    )

    def advance(low: Column, step: Column) -> Column:
        high = low + step
        return (
            when(high > len(items), low)
            .when(predicate(element_at(items_col, high)), high)
            .otherwise(low)
        )

    return aggregate(steps, lit(0), advance)
