"""Gaussian mixture models, fitted by Spark and scored by their exact likelihood.

Spark adds a small constant to every density. Features are standardized before fitting, so its effect on membership
probabilities is negligible. It would still overstate the likelihood of outliers, so the likelihood is computed here.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, rint

from tablewright.functions.arrays import argmax, to_double_array
from tablewright.functions.names import column, sql_double
from tablewright.ml.batches import map_matrix
from tablewright.ml.points import Points
from tablewright.ml.stages import ConstantVector
from tablewright.sources.tables import create_literal_table

SEED = 10
# Variance floor, in standardized units, for scoring a component that has collapsed onto duplicate rows.
_MIN_VARIANCE = 1e-6
_STEPS_PER_UNIT = 2.0**36


@dataclass(frozen=True)
class Mixture:
    """A full-covariance Gaussian mixture fitted to `points`. `means` and `covariances` are in standardized units."""

    points: Points
    model: Transformer
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's membership `probabilities` and its most probable component as `cluster`."""
        points_df = df.withColumn("_point", to_double_array(self.points.features))
        scored_df = self.model.transform(
            points_df.withColumn(
                "_standard", array_to_vector(_standard(self.points, "_point"))
            )
        )
        probabilities = vector_to_array(col("_shares")).alias("probabilities")
        return scored_df.select(*map(column, df.columns), probabilities).withColumn(
            "cluster", argmax("probabilities")
        )

    def log_likelihood(self) -> float:
        """Return the total log-likelihood of the points in their original units."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, _MIN_VARIANCE)
        log_normalizers = (
            0.5 * np.log(2 * math.pi * variances).sum(axis=1)
            + np.log(self.points.scale).sum()
        )
        log_coefficients = (
            np.log(np.maximum(self.weights, np.finfo(float).tiny)) - log_normalizers
        )
        whitening = eigenvectors / np.sqrt(variances)[:, None, :]
        projection = whitening.transpose(2, 0, 1).copy()
        whitened_means = np.einsum("cf,cfa->ac", self.means, whitening)[:, :, None]

        def score_samples(samples: np.ndarray) -> np.ndarray:
            offsets = projection @ samples.T - whitened_means
            log_probs = (
                log_coefficients[:, None]
                - np.einsum("acr,acr->cr", offsets, offsets) / 2
            )
            max_log_prob = log_probs.max(axis=0)
            return (
                max_log_prob + np.log(np.exp(log_probs - max_log_prob).sum(axis=0))
            )[:, None]

        scores_df = self.points.rows.select(
            map_matrix(_standard(self.points, "point"), score_samples)[0].alias("log")
        )
        return scores_df.agg(F.sum("log")).first()[0] or 0.0

    def components(self, spark: SparkSession) -> DataFrame:
        """Return the `weight` of each `cluster`, with its `model_mean` and `model_variance` per `feature`."""
        means = self.points.centre + self.means * self.points.scale
        variances = (
            np.maximum(np.diagonal(self.covariances, axis1=1, axis2=2), 0)
            * self.points.scale**2
        )
        rows = [
            (
                cluster,
                self.points.features[i],
                self.weights[cluster],
                mean,
                variances[cluster, i],
            )
            for (cluster, i), mean in np.ndenumerate(means)
        ]
        schema = "cluster int, feature string, weight double, model_mean double, model_variance double"
        return create_literal_table(spark, rows, schema)

    def covariance_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per entry of each component's covariance matrix."""
        features = self.points.features
        scale = self.points.scale
        entries = np.ndenumerate(self.covariances * np.outer(scale, scale))
        rows = [
            (cluster, features[a], features[b], value)
            for (cluster, a, b), value in entries
        ]
        return create_literal_table(
            spark,
            rows,
            "cluster int, feature_a string, feature_b string, covariance double",
        )


def fit_mixture(points: Points, k: int, iterations: int = 10) -> Mixture:
    """Fit a mixture of `k` Gaussians. A single component uses the points' mean and population covariance."""
    scaled_df = points.rows.select(_standard(points, "point").alias("x"))
    if k > 1 and points.count:
        col_params = {
            "featuresCol": "_standard",
            "probabilityCol": "_shares",
            "predictionCol": "_component",
        }
        estimator = GaussianMixture(k=k, maxIter=iterations, seed=SEED, **col_params)
        model = estimator.fit(
            scaled_df.select(array_to_vector(col("x")).alias("_standard"))
        )
        means, covariances = (
            [value.toArray() for value in values]
            for values in zip(*model.gaussiansDF.collect())
        )
        return Mixture(
            points,
            model,
            np.array(model.weights),
            np.array(means),
            np.array(covariances),
        )
    dim = len(points.features)
    moments = scaled_df.selectExpr(
        *(f"nvl(covar_pop(x[{a}], x[{b}]), 0)" for a, b in np.ndindex(dim, dim))
    ).first()
    weights = np.full(k, 1 / k)
    covariances = np.tile(np.reshape(moments, (dim, dim)), (k, 1, 1))
    uniform_model = ConstantVector(
        inputCol="_standard", outputCol="_shares", values=weights.tolist()
    )
    means = np.tile((points.mean - points.centre) / points.scale, (k, 1))
    return Mixture(points, uniform_model, weights, means, covariances)


def _standard(points: Points, array_col: str) -> Column:
    scaling_params = enumerate(
        zip(map(sql_double, points.centre), map(sql_double, points.scale), strict=True)
    )
    values = (
        expr(f"({array_col}[{i}] - {centre}) / {scale}")
        for i, (centre, scale) in scaling_params
    )
    # Round because the low-order bits of mean-imputed values vary with partitioning, and fitting would amplify that.
    return array(*(rint(value * _STEPS_PER_UNIT) / _STEPS_PER_UNIT for value in values))
