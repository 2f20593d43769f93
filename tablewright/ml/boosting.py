"""Tune the number of boosting iterations from a single fit."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.ml.tuning import Learner, with_predictions

Ensemble = GBTClassificationModel | GBTRegressionModel


@dataclass(frozen=True)
class BoostedLearner(Learner):
    """Learner for gradient-boosted trees whose parameter grid includes `maxIter`.

    Boosting adds trees sequentially, so a smaller ensemble is a prefix of a larger one. Only the largest
    `maxIter` is fitted, and the smaller ensembles are derived by truncation.
    """

    def try_grid(
        self, train_df: DataFrame, validation_df: DataFrame, at_once: int
    ) -> tuple[DataFrame, list[Column]]:
        max_iter = max(params["maxIter"] for params in self.grid)
        max_iter_grid = [{**params, "maxIter": max_iter} for params in self.grid]
        distinct_params = [
            params
            for i, params in enumerate(max_iter_grid)
            if params not in max_iter_grid[:i]
        ]
        ensembles = self.fit_each(train_df, distinct_params, at_once)
        truncated_models = [
            _truncate_ensemble(
                train_df.sparkSession, ensembles[index], params["maxIter"]
            )
            for params, index in zip(
                self.grid, map(distinct_params.index, max_iter_grid), strict=True
            )
        ]
        return with_predictions(validation_df, truncated_models)


def _truncate_ensemble(
    spark: SparkSession, ensemble: Ensemble, num_trees: int
) -> Ensemble:
    """Build a model from the first `num_trees` trees, so features are unpacked once per row rather than per tree.

    Calls the JVM directly because PySpark does not expose the public constructor that takes trees and weights.
    """
    java_model = ensemble._java_obj
    java_class = getattr(spark._jvm, java_model.getClass().getName())
    truncated_model = java_class(
        ensemble.uid,
        java_model.trees()[:num_trees],
        java_model.treeWeights()[:num_trees],
    )
    return type(ensemble)(truncated_model).setFeaturesCol(ensemble.getFeaturesCol())
