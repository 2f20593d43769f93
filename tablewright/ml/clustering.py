"""K-means and bisecting k-means: model fitting, parameter sweeps over k, and cluster profiling."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get

from tablewright.functions.arrays import to_dense_vector
from tablewright.functions.names import constant, quoted, string_array_literal
from tablewright.ml.cluster_costs import bisecting_costs, kmeans_costs
from tablewright.ml.points import Points
from tablewright.ml.stages import UntrainedModel
from tablewright.operators.columns import stack
from tablewright.runtime.concurrency import run_concurrently
from tablewright.sources.tables import create_literal_table

SEED = 1
ITERATIONS = 20
# Limit concurrency because Spark caches a copy of the data for each k while initializing centres.
_MAX_CONCURRENT_INITS = 3


@dataclass(frozen=True)
class FittedClusters:
    """A clustering model fitted on named numeric columns. `cost` is the within-cluster sum of squared distances."""

    model: Transformer
    features: Sequence[str]
    centres: Sequence[Sequence[float]]
    cost: float

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's `cluster` and its squared Euclidean `distance` to that cluster's centre."""
        distance_sql = " + ".join(
            f"pow({quoted(name)} - _centre[{i}], 2)"
            for i, name in enumerate(self.features)
        )
        centre = get(constant(self.centres, "array<array<double>>"), "cluster")
        return (
            self.model.transform(
                df.withColumn("features", to_dense_vector(self.features))
            )
            .withColumn("cluster", col("prediction").cast("int"))
            .withColumn("_centre", centre)
            .selectExpr(
                *map(quoted, df.columns), "cluster", f"{distance_sql} AS distance"
            )
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return the `centre` coordinates, with one row per `cluster` and `feature`."""
        rows = [
            (i, *pair)
            for i, centre in enumerate(self.centres)
            for pair in zip(self.features, centre, strict=True)
        ]
        return create_literal_table(
            spark, rows, "cluster int, feature string, centre double"
        )


def kmeans(points: Points, k: int, iterations: int = ITERATIONS) -> FittedClusters:
    """Fit at most `k` clusters with k-means. With zero iterations, the result holds the initial centres."""
    # Force the row solver: the block solver, which Spark picks for wide rows, fails with fewer than k distinct rows.
    return _fit(points, KMeans(k=k, maxIter=iterations, seed=SEED, solver="row"))


def bisecting_kmeans(points: Points, k: int) -> FittedClusters:
    """Fit at most `k` clusters with bisecting k-means, which splits clusters in two from the top down."""
    return _fit(points, BisectingKMeans(k=k, maxIter=ITERATIONS, seed=SEED))


def sweep_costs(
    points: Points,
    method: Callable[[Points, int], FittedClusters],
    k_values: Sequence[int],
) -> dict[int, float]:
    """Return the training cost for each k.

    `kmeans` and `bisecting_kmeans` share passes over the data across all values of k. Other methods are fitted per k.
    """
    spark = points.rows.sparkSession
    if points.count and k_values and method is bisecting_kmeans:
        return bisecting_costs(points, k_values, ITERATIONS, SEED)
    if points.count and method is kmeans:
        initial_centres = run_concurrently(
            spark,
            lambda k: np.array(kmeans(points, k, 0).centres),
            k_values,
            _MAX_CONCURRENT_INITS,
        )
        return kmeans_costs(
            points, dict(zip(k_values, initial_centres, strict=True)), ITERATIONS
        )
    return dict(
        zip(
            k_values,
            run_concurrently(spark, lambda k: method(points, k).cost, k_values),
            strict=True,
        )
    )


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the k whose cost is furthest below the line between the curve's endpoints. Ties go to the smallest k."""
    min_k, max_k = min(costs), max(costs)

    def distance_below_line(k: int) -> float:
        fraction = (k - min_k) / max(1, max_k - min_k)
        return (1 - fraction) * costs[min_k] + fraction * costs[max_k] - costs[k]

    return max(sorted(costs), key=distance_below_line)


def profile_clusters(assigned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count (`members`) and the min, mean and max of each `feature` for every non-empty `cluster`."""
    return (
        stack(assigned_df, features, "double", keep=["cluster"])
        .groupBy("cluster", "position")
        .agg(
            count("*").alias("members"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("position", string_array_literal(features)[col("position")])
        .withColumnRenamed("position", "feature")
    )


def _fit(points: Points, estimator: KMeans | BisectingKMeans) -> FittedClusters:
    if not points.count:
        return FittedClusters(UntrainedModel(), points.features, [], 0.0)
    model = estimator.fit(
        points.rows.select(array_to_vector(col("point")).alias("features"))
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    return FittedClusters(model, points.features, centres, model.summary.trainingCost)
