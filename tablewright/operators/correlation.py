"""Pairwise covariance and correlation, computed over the rows where all selected columns are finite."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tablewright.functions.arrays import to_dense_vector
from tablewright.functions.names import column, quoted, string_array_literal
from tablewright.functions.recode import first_match
from tablewright.operators.columns import stack
from tablewright.operators.joins import lookup_join
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.quantiles import compute_cumulative_counts
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import create_literal_table

# Minimum absolute correlation for each strength label.
STRENGTH_THRESHOLDS = {
    "very weak": 0.0,
    "weak": 0.2,
    "moderate": 0.4,
    "strong": 0.6,
    "very strong": 0.8,
}
# Above this many columns, one aggregate per pair generates more code than the JVM will compile.
MAX_AGGREGATED_COLUMNS = 12


def strength(correlation: Column) -> Column:
    """Return the strength label for a correlation, or null if the correlation is null."""
    return first_match(
        [
            (F.abs(correlation) >= cutoff, label)
            for label, cutoff in reversed(STRENGTH_THRESHOLDS.items())
        ]
    )


def compute_pearson_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise covariances and Pearson correlations, with `feature_a` sorting before `feature_b`.

    The correlation is null if either column is constant.
    """
    names = sorted(columns)
    moments_fn = (
        _compute_moments_by_aggregation
        if len(names) <= MAX_AGGREGATED_COLUMNS
        else _compute_moments_by_matrix
    )
    pearson = expr("try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))")
    return moments_fn(filter_complete_rows(df, names), names).select(
        string_array_literal(names)[col("a")].alias("feature_a"),
        string_array_literal(names)[col("b")].alias("feature_b"),
        "used_rows",
        col("covariance").alias("covar_population"),
        expr("try_divide(covariance * used_rows, used_rows - 1)").alias("covar_sample"),
        pearson.alias("pearson"),
        strength(pearson).alias("strength"),
    )


def compute_average_ranks(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the unique `key` and each column's 1-based ascending rank. Tied values get their average rank."""
    long_df = stack(df, columns, "double", keep=[key])
    rank = col("below") + (col("count") + 1) / 2
    ranks_df = materialize(
        compute_cumulative_counts(long_df).select(
            "position", "value", rank.alias("rank")
        ),
        "ranks",
    )
    pivot_exprs = [
        F.max(when(col("position") == i, col("rank"))).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        lookup_join(long_df, ranks_df, ["position", "value"])
        .groupBy(column(key))
        .agg(*pivot_exprs)
    )


def compute_spearman_correlations(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute pairwise Spearman correlations as the Pearson correlations of the ranks from `compute_average_ranks`."""
    pairs_df = compute_pearson_correlations(
        compute_average_ranks(filter_complete_rows(df, columns), key, columns), columns
    )
    return pairs_df.select(
        "feature_a", "feature_b", "used_rows", col("pearson").alias("spearman")
    )


def _compute_moments_by_aggregation(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the population moments for each pair of column indices `a` and `b` in a single lazy aggregation."""
    variances_sql = ", ".join(f"var_pop({quoted(name)})" for name in names)
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, covar_pop({quoted(names[a])}, {quoted(names[b])}) AS covariance)"
        for a, b in combinations(range(len(names)), 2)
    )
    return (
        rows.selectExpr(
            "count(*) AS used_rows",
            f"array({variances_sql}) AS variances",
            f"array({pairs_sql}) AS pairs",
        )
        .selectExpr("used_rows", "variances", "inline(pairs)")
        .selectExpr(
            "a",
            "b",
            "used_rows",
            "covariance",
            "variances[a] AS variance_a",
            "variances[b] AS variance_b",
        )
    )


def _compute_moments_by_matrix(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute pairwise population moments with MLlib's matrix routines: more passes, but no per-pair codegen."""
    vectors_df = rows.select(to_dense_vector(names).alias("vector"))
    num_rows = vectors_df.count()
    cov = np.full((len(names), len(names)), 0.0 if num_rows else None)
    if num_rows > 1:
        stddevs = (
            vectors_df.select(Summarizer.std(vectors_df.vector)).first()[0].toArray()
        )
        correlations = np.nan_to_num(
            Correlation.corr(vectors_df, "vector").first()[0].toArray()
        )
        cov = correlations * np.outer(stddevs, stddevs) * (num_rows - 1) / num_rows
    return create_literal_table(
        rows.sparkSession,
        [
            (a, b, num_rows, cov[a, b], cov[a, a], cov[b, b])
            for a, b in combinations(range(len(names)), 2)
        ],
        "a int, b int, used_rows bigint, covariance double, variance_a double, variance_b double",
    )
