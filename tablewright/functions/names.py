"""Helpers for using column names and literals safely in expressions and SQL strings."""

import json
import math
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name, or return a Column unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def make_unique_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Append '_2', '_3', ... to names that collide with an earlier or `taken` name, ignoring case as Spark does."""
    used = {name.lower() for name in taken}
    requested = {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used:
            name = next(
                candidate
                for i in count(2)
                if (candidate := f"{name}_{i}").lower() not in used | requested
            )
        used.add(name.lower())
        result.append(name)
    return result


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Format numbers as a SQL array of double literals."""
    return f"array({', '.join(map(sql_double, values))})"


def bigint(value: int) -> Column:
    """Create a bigint literal, so the column type does not depend on the value's magnitude."""
    return lit(value).cast("bigint")


def constant(value: list | dict, sql_type: str) -> Column:
    """Create a literal from a list or dict. It is sent to the JVM in one call; `F.lit` makes one per element."""
    return from_json(lit(json.dumps(value)), sql_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Create a literal array of strings."""
    return constant(list(values), "array<string>")
