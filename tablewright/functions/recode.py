"""Recode values into categories using ordered rules, an allowlist or numeric bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import when

from tablewright.functions.names import ColumnOrName, column


@dataclass(frozen=True)
class Band:
    """A named numeric range with inclusive bounds."""

    name: str
    low: float = -inf
    high: float = inf


def first_match(
    rules: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the category of the first matching rule, or `default` if none matches."""
    (condition, category), *rest = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), rest, when(condition, category)
    ).otherwise(default)


def any_in(columns: Sequence[ColumnOrName], values: Sequence) -> Column:
    """Check whether any of the columns has a value in `values`."""
    return reduce(or_, (column(col).isin(list(values)) for col in columns))


def replace_disallowed(
    value: ColumnOrName, allowed: Sequence[str], other: str
) -> Column:
    """Replace values that are not in `allowed`, including nulls, with `other`."""
    return when(column(value).isin(list(allowed)), column(value)).otherwise(other)


def assign_band(
    value: ColumnOrName, bands: Sequence[Band], other: str | None = None
) -> Column:
    """Return the name of the band containing `value`, or `other`. Raise ValueError if bands overlap."""
    for lower, upper in pairwise(sorted(bands, key=lambda band: band.low)):
        if upper.low <= lower.high:
            raise ValueError(f"the bands {lower.name!r} and {upper.name!r} overlap")
    return first_match(
        [(column(value).between(band.low, band.high), band.name) for band in bands],
        other,
    )
