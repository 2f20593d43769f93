"""Cached numeric feature arrays for clustering."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tablewright.functions.arrays import to_double_array
from tablewright.functions.names import column, constant, quoted
from tablewright.ml.pinning import pinned, choose_task_count
from tablewright.operators.missing import fill_mean, nullify_infinities
from tablewright.operators.summaries import describe


@dataclass(frozen=True)
class Points:
    """Cached `rows` with a single array column, `point`, plus the mean and population variance of each feature."""

    rows: DataFrame
    features: Sequence[str]
    count: int
    mean: np.ndarray
    variance: np.ndarray

    @property
    def total_cost(self) -> float:
        """The sum of squared distances to the overall mean, which is the cost of a single cluster."""
        return float(self.variance.sum()) * self.count

    @property
    def scale(self) -> np.ndarray:
        """The standardization scale of each feature: its standard deviation, or 1 if it is constant.

        Rounded, like `centre`, because the low-order bits of a floating-point sum depend on row order.
        """
        return np.array(
            [float(f"{variance**0.5 or 1:.6g}") for variance in self.variance]
        )

    @property
    def centre(self) -> np.ndarray:
        """The standardization offset of each feature: its mean, rounded to a thousandth of `scale`."""
        return np.round(self.mean / self.scale, 3) * self.scale

    def as_columns(self) -> DataFrame:
        """Return the evenly partitioned rows with one column per feature."""
        return self.rows.selectExpr(
            *(f"point[{i}] AS {quoted(name)}" for i, name in enumerate(self.features))
        )

    def mean_of(self, feature: Column) -> Column:
        """Look up the overall mean for the feature name in the `feature` column."""
        return constant(
            dict(zip(self.features, self.mean.tolist(), strict=True)),
            "map<string, double>",
        )[feature]


def impute_mean(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace nulls, NaNs and infinities in `features` with the mean of each column's finite values."""
    return fill_mean(nullify_infinities(df, features), features, if_empty=0.0)


@contextmanager
def points_of(
    df: DataFrame, key: str, features: Sequence[str], clusters: int = 0
) -> Iterator[Points]:
    """Yield the numeric `features` of `df` as `Points`, cached until the context exits.

    The features must have no missing values. See `pinned` for the requirements on `key`.
    `clusters` is the number of centroids each row is compared with per pass; more centroids justify more tasks.
    """
    stats = {row.feature: row for row in describe(df, features).collect()}
    count = stats[features[0]].value_count
    mean = np.array([stats[name].mean_value or 0.0 for name in features])
    variance = np.array([stats[name].stddev_value or 0.0 for name in features]) ** 2 * (
        1 - 1 / max(count, 1)
    )
    num_tasks = choose_task_count(
        df.sparkSession, count * len(features), work=count * (len(features) + clusters)
    )
    with pinned(
        df.select(to_double_array(features).alias("point"), column(key)), key, num_tasks
    ) as points_df:
        yield Points(points_df, features, count, mean, variance)
