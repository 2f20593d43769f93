"""Data profiling for tables with nested schemas."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from tablewright.functions.names import column, string_array_literal

_NESTED_KINDS = ("object", "list")


def profile_paths(df: DataFrame) -> DataFrame:
    """Compute the `field_type` and `value_count` of every populated `field_path`, at any depth, in a single pass.

    Paths are dot-separated, with '[]' denoting array elements. Scalar fields also get an exact `distinct_count`,
    and integer fields get their maximum, `max_integer`, if it fits in 64 bits.
    """
    paths = [
        entry
        for field in df.schema
        for entry in _walk_paths(field.name, field.dataType, array(column(field.name)))
    ]
    string_arrays = (
        (
            _to_placeholders(values)
            if field_type in _NESTED_KINDS
            else values.cast("array<string>")
        )
        for _, field_type, values in paths
    )
    exploded_df = df.select(
        posexplode(array(*string_arrays).cast("array<array<string>>")).alias(
            "position", "values"
        )
    )
    counts_df = (
        exploded_df.select("position", explode("values").alias("value"))
        .groupBy("position", "value")
        .count()
    )

    field_type = string_array_literal(field_type for _, field_type, _ in paths)[
        col("position")
    ]
    integer_value = when(
        field_type == "integer", col("value").try_cast("decimal(38, 0)")
    )
    profile_df = counts_df.groupBy("position").agg(
        string_array_literal(path for path, _, _ in paths)[col("position")].alias(
            "field_path"
        ),
        field_type.alias("field_type"),
        F.sum("count").alias("value_count"),
        when(~field_type.isin(*_NESTED_KINDS), count("*")).alias("distinct_count"),
        F.max(integer_value).try_cast("bigint").alias("max_integer"),
    )
    return profile_df.drop("position")


def _walk_paths(
    path: str, data_type: DataType, raw_values: Column
) -> Iterator[tuple[str, str, Column]]:
    """Recursively yield (path, field type, per-row array of non-null values) for `path` and its descendants."""
    values = array_compact(raw_values)
    yield path, _classify_type(data_type), values
    if isinstance(data_type, ArrayType):
        yield from _walk_paths(f"{path}[]", data_type.elementType, flatten(values))
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_paths(
                f"{path}.{field.name}", field.dataType, values[field.name]
            )


def _classify_type(data_type: DataType) -> str:
    match data_type:
        case StructType() | MapType():
            return "object"
        case ArrayType():
            return "list"
        case IntegralType() | NumericType(scale=0):
            return "integer"
        case NumericType():
            return "number"
        case BooleanType():
            return "boolean"
    return "text"


def _to_placeholders(values: Column) -> Column:
    return array_repeat(lit(""), size(values))
