"""Inspect fitted models: weights by feature name, hyperparameters and training history."""

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.one_vs_rest import LinearOneVsRestModel
from tablewright.sources.tables import create_literal_table

INTERCEPT = "intercept"


class Weight(NamedTuple):
    """A single learned value. `kind` is 'coefficient', 'importance' or, for a neural network, 'weight_count'."""

    kind: str
    class_name: str | None
    feature: str | None
    value: float


def extract_weights(
    model: Transformer, features: Sequence[str], classes: Sequence[str] = ()
) -> Iterator[Weight]:
    """Yield a tree model's feature importances, or a linear model's coefficients and intercept for each class.

    For a neural network, yield only the number of weights.
    """
    if hasattr(type(model), "featureImportances"):
        for feature, importance in rank_feature_importances(model, features):
            yield Weight("importance", None, feature, importance)
    elif isinstance(model, MultilayerPerceptronClassificationModel):
        yield Weight("weight_count", None, None, float(model.weights.size))
    else:
        for class_name, coefficients, intercept in _iter_linear_coefficients(
            model, classes
        ):
            for feature, value in zip(
                [*features, INTERCEPT], [*coefficients, intercept], strict=True
            ):
                yield Weight("coefficient", class_name, feature, float(value))


def rank_feature_importances(
    model: Transformer, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return a tree model's feature importances in descending order, ties broken by name. All 0 if untrained."""
    importances = (
        model.featureImportances.toArray().tolist()
        if hasattr(type(model), "featureImportances")
        else []
    )
    return sorted(
        zip(features, importances or [0.0] * len(features), strict=True),
        key=lambda kv: (-kv[1], kv[0]),
    )


def get_model_params(model: Transformer) -> dict[str, Any]:
    """Return a fitted model's hyperparameters, including defaults and excluding column names and learned values."""
    final_stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    params = {
        param.name: value for param, value in final_stage.extractParamMap().items()
    }
    learned_params = (
        LinearOneVsRestModel.coefficients.name,
        LinearOneVsRestModel.intercepts.name,
    )
    return {
        name: params[name]
        for name in sorted(params)
        if not name.endswith("Col") and name not in learned_params
    }


def get_training_history(spark: SparkSession, model: Transformer) -> DataFrame:
    """Return a linear model's training `loss` per `iteration`, where iteration 0 is the initial state."""
    losses = (
        model.summary.objectiveHistory if getattr(model, "hasSummary", False) else []
    )
    rows = [
        (iteration, loss, iteration == len(losses) - 1)
        for iteration, loss in enumerate(losses)
    ]
    return create_literal_table(
        spark, rows, "iteration int, loss double, is_last boolean"
    )


def _iter_linear_coefficients(
    model: Transformer, classes: Sequence[str]
) -> Iterator[tuple[str | None, Sequence[float], float]]:
    """Yield (class, coefficients, intercept) for each linear function. A binary model has one, for label 1."""
    if isinstance(model, LinearOneVsRestModel):
        yield from zip(
            classes,
            model.getOrDefault("coefficients"),
            model.getOrDefault("intercepts"),
            strict=False,
        )
    elif isinstance(model, LogisticRegressionModel) and model.interceptVector.size > 1:
        yield from zip(
            classes,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
            strict=False,
        )
    elif isinstance(
        model, LogisticRegressionModel | LinearSVCModel | LinearRegressionModel
    ):
        yield (
            classes[1] if len(classes) > 1 else None
        ), model.coefficients.toArray(), model.intercept
