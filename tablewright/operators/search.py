"""Evaluate multiple search conditions in a single scan."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when


def search(df: DataFrame, searches: Mapping[str, Column | str]) -> DataFrame:
    """Return each row once per matching search, prepending `search_name`. Conditions are Columns or SQL strings."""
    conditions = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in searches.items()
    }
    matches = array(*(when(condition, name) for name, condition in conditions.items()))
    return (
        df.filter(reduce(or_, conditions.values()))
        .select(explode(matches).alias("search_name"), "*")
        .filter(col("search_name").isNotNull())
    )
