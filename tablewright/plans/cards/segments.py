"""Cardholder segmentation by card usage.

Features are not scaled, so monetary amounts dominate frequencies. Missing values are imputed with the column mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablewright.functions.arrays import to_double_array
from tablewright.functions.names import constant
from tablewright.ml.clustering import (
    bisecting_kmeans,
    profile_clusters,
    sweep_costs,
    find_elbow,
    kmeans,
)
from tablewright.ml.mixtures import fit_mixture
from tablewright.ml.points import impute_mean, points_of
from tablewright.ml.silhouette import compute_silhouette_scores
from tablewright.operators.missing import profile_missing_values
from tablewright.operators.sampling import sample
from tablewright.plans.cards.fields import KEY, TABLE, USAGE
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import create_literal_table, load_table

MIXTURE_FEATURES = ("balance", "credit_limit", "payments")


def card_segments(
    spark: SparkSession, data_dir: str, *, k: int = 15, report: Reporter = store_report
) -> DataFrame:
    """Return each cardholder's k-means segment and squared distance to its centroid."""
    raw_df = load_table(spark, data_dir, TABLE)
    report("missing_values", lambda: profile_missing_values(raw_df))
    holders_df = impute_mean(raw_df, USAGE)
    with points_of(holders_df, KEY, USAGE) as points:
        model = kmeans(points, k)
    clustered_df = model.assign(holders_df)
    report("centres", lambda: model.centre_table(spark))
    report(
        "silhouette",
        lambda: compute_silhouette_scores(
            clustered_df, "cluster", to_double_array(USAGE)
        ),
    )
    return clustered_df.selectExpr(
        KEY, "minimum_payments", "cluster AS segment", "distance"
    )


def card_segment_profiles(
    spark: SparkSession, data_dir: str, *, k: int = 15
) -> DataFrame:
    """Profile each segment from `card_segments`: its size, centroid and range for every usage feature."""
    holders_df = impute_mean(load_table(spark, data_dir, TABLE), USAGE)
    with points_of(holders_df, KEY, USAGE) as points:
        model = kmeans(points, k)
    return (
        profile_clusters(model.assign(holders_df), USAGE)
        .join(model.centre_table(spark), ["cluster", "feature"])
        .withColumnsRenamed({"cluster": "segment", "members": "holders"})
        .select(
            "segment",
            "feature",
            "holders",
            "centre",
            "min_value",
            "mean_value",
            "max_value",
        )
        .withColumn("overall_mean", points.mean_of(col("feature")))
    )


def card_bisecting_segments(
    spark: SparkSession, data_dir: str, *, k: int = 15
) -> DataFrame:
    """Return each cardholder's bisecting k-means segment and the size of that segment."""
    holders_df = impute_mean(load_table(spark, data_dir, TABLE), USAGE)
    with points_of(holders_df, KEY, USAGE) as points:
        clustered_df = bisecting_kmeans(points, k).assign(holders_df)
    cluster_sizes = dict(clustered_df.groupBy("cluster").count().collect())
    segment_size = constant(
        [cluster_sizes.get(segment, 0) for segment in range(k)], "array<bigint>"
    )[col("cluster")]
    return clustered_df.select(
        KEY, col("cluster").alias("segment"), segment_size.alias("segment_size")
    )


def card_cost_sweep(
    spark: SparkSession, data_dir: str, *, max_k: int = 49
) -> DataFrame:
    """Compare k-means and bisecting k-means costs for k from 2 to `max_k`, to help select the algorithm and k."""
    k_values = range(2, max_k + 1)
    with points_of(
        impute_mean(load_table(spark, data_dir, TABLE), USAGE), KEY, USAGE
    ) as points:
        kmeans_costs = sweep_costs(points, kmeans, k_values)
        bisecting_costs = sweep_costs(points, bisecting_kmeans, k_values)
    return create_literal_table(
        spark,
        [
            (
                k,
                kmeans_costs[k],
                bisecting_costs[k],
                kmeans_costs[k] - bisecting_costs[k],
                points.total_cost,
            )
            for k in k_values
        ],
        "k int, kmeans_cost double, bisecting_cost double, difference double, total_cost double",
    )


def auto_k_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 9,
    fraction: float = 0.1,
    report: Reporter = store_report
) -> DataFrame:
    """Select k using the elbow method on a sample, then cluster all cardholders with that k."""
    raw_df = load_table(spark, data_dir, TABLE)
    holders_df = impute_mean(raw_df.withColumn("original", struct("*")), USAGE)
    with points_of(sample(holders_df, KEY, fraction, seed=1), KEY, USAGE) as points:
        costs = sweep_costs(points, kmeans, range(2, max_k + 1))
    best_k = find_elbow(costs)
    with points_of(holders_df, KEY, USAGE) as points:
        model = kmeans(points, best_k)
        dataset_stats = (points.count, points.total_cost)

    clustered_df = model.assign(holders_df)
    silhouette_df = compute_silhouette_scores(
        clustered_df, "cluster", to_double_array(USAGE)
    )
    report("holders", lambda: clustered_df.select("original.*", "cluster"))
    report("centres", lambda: model.centre_table(spark))
    report("sizes", lambda: silhouette_df.select("cluster", "members"))
    metrics_by_k = {
        best_k: (model.cost, silhouette_df.agg(F.max("overall")).first()[0])
    }
    return create_literal_table(
        spark,
        [
            (k, cost, k == best_k, *metrics_by_k.get(k, (None, None)), *dataset_stats)
            for k, cost in costs.items()
        ],
        "k int, sample_cost double, chosen boolean, full_cost double, silhouette double, "
        "holders bigint, total_cost double",
    )


def card_mixture_sweep(
    spark: SparkSession, data_dir: str, *, max_k: int = 49
) -> DataFrame:
    """Fit Gaussian mixtures to balance, credit limit and payments and return the log-likelihood per component count."""
    holders_df = impute_mean(load_table(spark, data_dir, TABLE), MIXTURE_FEATURES)
    k_values = range(1, max_k + 1)
    with points_of(holders_df, KEY, MIXTURE_FEATURES, clusters=max_k) as points:
        baseline, *log_likelihoods = run_concurrently(
            spark, lambda k: fit_mixture(points, k).log_likelihood(), k_values
        )
    return create_literal_table(
        spark,
        [
            (k, log_likelihood, points.count, baseline)
            for k, log_likelihood in enumerate(log_likelihoods, start=2)
        ],
        "k int, log_likelihood double, holders bigint, single_log_likelihood double",
    )
