"""Feature ranking by a chi-square test of independence against the label."""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablewright.functions.names import column, constant
from tablewright.operators.columns import stack
from tablewright.operators.joins import lookup_join
from tablewright.operators.quantiles import approximate_quantiles
from tablewright.runtime.workspace import materialize

# Smaller p-values are clamped to this value; the test statistic breaks the resulting ties.
MIN_P_VALUE = 1e-6
_MAX_EXACT_DOF = 1_000_000


class ChiSquareResult(NamedTuple):
    """Result of Pearson's chi-square test of one feature against the label."""

    feature: str
    statistic: float
    degrees: int
    p_value: float


def rank_by_chi_square(
    df: DataFrame, features: Sequence[str], label_col: str, bins: int | None = None
) -> list[ChiSquareResult]:
    """Test each feature against the label and return the results, most significant first.

    Features must not contain nulls. Each distinct value is a category; the contingency tables stay distributed, so
    cardinality is not limited. For continuous features, set `bins` to use that many approximate quantile bins instead.
    """
    labelled_df = df.withColumn("_label", column(label_col))
    label_counts = materialize(
        labelled_df.groupBy("_label").agg(count("*").alias("label_rows")), "labels"
    )
    num_labels, total_rows = label_counts.agg(
        count("*"), coalesce(F.sum("label_rows"), lit(0))
    ).first()
    stacked_df = stack(
        labelled_df, features, "double" if bins else "string", keep=["_label"]
    )
    if bins:
        stacked_df = stacked_df.withColumn("value", _bin_index(df, features, bins))
    observed_counts = stacked_df.groupBy("position", "value", "_label").count()
    # Within a category, sum((O - E)^2 / E) equals sum(O^2 / E) minus the category's row count. Empty cells
    # contribute nothing in that form, so they can be omitted.
    category_stats = (
        lookup_join(observed_counts, label_counts, ["_label"])
        .groupBy("position", "value")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.pow("count", 2) / col("label_rows")).alias("squares"),
        )
    )
    contribution = col("squares") * total_rows / col("rows") - col("rows")
    stats_df = category_stats.groupBy("position").agg(F.sum(contribution), count("*"))
    stats = {
        position: (statistic, (num_categories - 1) * (num_labels - 1))
        for position, statistic, num_categories in stats_df.collect()
    }

    results = []
    for position, feature in enumerate(features):
        statistic, dof = stats.get(position, (0.0, 0))
        statistic = max(statistic, 0.0) if dof else 0.0
        results.append(
            ChiSquareResult(
                feature,
                statistic,
                dof,
                max(chi_square_p_value(statistic, dof), MIN_P_VALUE),
            )
        )
    # Round to nine significant digits so equivalent features tie regardless of floating-point summation order.
    return sorted(
        results,
        key=lambda r: (
            float(f"{r.p_value:.9g}"),
            -float(f"{r.statistic:.9g}"),
            r.feature,
        ),
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the probability that a chi-square variable with `dof` degrees of freedom exceeds `statistic`."""
    if statistic <= 0 or dof <= 0:
        return 1.0
    if dof > _MAX_EXACT_DOF:
        # The cube-root normal approximation (Wilson and Hilferty, 1931) is accurate to eight digits in this range.
        variance = 2 / (9 * dof)
        return 1 - NormalDist(1 - variance, math.sqrt(variance)).cdf(
            (statistic / dof) ** (1 / 3)
        )
    half_stat, is_odd = statistic / 2, dof % 2
    powers = (n + is_odd / 2 for n in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half_stat)))


def _bin_index(df: DataFrame, features: Sequence[str], bins: int) -> Column:
    """Return the bin index of each stacked `value`: the number of its feature's bin edges that it exceeds."""
    quantiles_df = approximate_quantiles(
        df, features, [n / bins for n in range(1, bins)], rank_error=0.01 / bins
    )
    edges_by_feature = {row.feature: row.quantiles for row in quantiles_df.collect()}
    bin_edges = constant(
        [edges_by_feature[feature] for feature in features], "array<array<double>>"
    )[col("position")]
    return sum((col("value") > bin_edges[i]).cast("int") for i in range(bins - 1))
