"""Grid search with cross-validation.

Unlike Spark's `CrossValidator`, folds are assigned by key and run concurrently, all parameter sets for a fold are
scored in one pass, per-fold scores are retained, and a learner can share computation across parameter sets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from threading import BoundedSemaphore
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.functions.names import quoted
from tablewright.ml.metrics import Objective
from tablewright.ml.stages import UntrainedModel
from tablewright.runtime.concurrency import run_concurrently

Params = Mapping[str, Any]

# Each running fit caches its own copy of the training data, so this limits memory as well as threads.
MAX_CONCURRENT_FITS = 8
# Shared by all searches in the process, so the limit also holds across concurrent searches.
fit_semaphore = BoundedSemaphore(MAX_CONCURRENT_FITS)


def grid(**param_values: Sequence) -> list[Params]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values, strict=True))
        for values in product(*param_values.values())
    ]


@dataclass(frozen=True)
class Learner:
    """An estimator factory and the parameter grid to search."""

    estimator: Callable[..., Estimator]
    grid: Sequence[Params] = ({},)

    def fit_each(
        self, df: DataFrame, param_sets: Sequence[Params], at_once: int = 1
    ) -> list[Transformer]:
        """Fit one model per parameter set."""

        def fit(params: Params) -> Transformer:
            with fit_semaphore:
                return self.estimator(**params).fit(df)

        return run_concurrently(df.sparkSession, fit, param_sets, at_once)

    def try_grid(
        self, train_df: DataFrame, validation_df: DataFrame, at_once: int
    ) -> tuple[DataFrame, list[Column]]:
        """Fit the grid and return the scored validation data and one prediction column per parameter set."""
        return with_predictions(
            validation_df, self.fit_each(train_df, self.grid, at_once)
        )


@dataclass(frozen=True, kw_only=True)
class UnsupportedLearner(Learner):
    """A placeholder for a learner that does not support the problem, so it is still listed, without scores."""

    reason: str
    estimator: None = None

    def fit_each(
        self, df: DataFrame, param_sets: Sequence[Params], at_once: int = 1
    ) -> list[Transformer]:
        return [UntrainedModel()] * len(param_sets)


@dataclass(frozen=True)
class TrainingData:
    """Cached training data with `label`, `features` and `fold` columns."""

    rows: DataFrame
    fold_sizes: tuple[int, ...]

    def splits(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return the (training, validation) split for each fold."""
        fold = col("fold")
        return [
            (self.rows.filter(fold != n), self.rows.filter(fold == n))
            for n in range(len(self.fold_sizes))
        ]


@dataclass(frozen=True)
class Trial:
    """A parameter set and its per-fold scores."""

    settings: Params
    scores: tuple[float, ...]

    @property
    def mean(self) -> float:
        """The unweighted mean score across folds."""
        return fmean(self.scores)


@dataclass(frozen=True)
class TuningResult:
    """The model refitted on all training data with the best parameters, and the trials used to select them."""

    model: Transformer
    settings: Params
    trials: Sequence[Trial] = ()


def with_predictions(
    df: DataFrame, models: Sequence[Transformer]
) -> tuple[DataFrame, list[Column]]:
    """Add one prediction column per model, and return the DataFrame along with the new columns."""
    prediction_cols = [f"_prediction_{i}" for i in range(len(models))]
    for name, model in zip(prediction_cols, models, strict=True):
        df = model.transform(df).selectExpr(
            *map(quoted, df.columns), f"prediction AS {name}"
        )
    return df, [col(name) for name in prediction_cols]


def cross_validate(
    learner: Learner,
    splits: Sequence[tuple[DataFrame, DataFrame]],
    objective: Objective,
    at_once: int = MAX_CONCURRENT_FITS,
) -> list[Trial]:
    """Score every parameter set in the grid on every (training, validation) split."""

    def score_fold(split: tuple[DataFrame, DataFrame]) -> tuple[float, ...]:
        scored_df, predictions = learner.try_grid(*split, at_once // len(splits))
        return scored_df.agg(
            *(objective.measure(col("label"), prediction) for prediction in predictions)
        ).first()

    scores_by_fold = run_concurrently(
        splits[0][0].sparkSession, score_fold, splits, at_once
    )
    return [
        Trial(*trial_args)
        for trial_args in zip(
            learner.grid, zip(*scores_by_fold, strict=True), strict=True
        )
    ]


def select_best_trial(trials: Sequence[Trial], objective: Objective) -> Trial:
    """Return the trial with the best mean score. Ties go to the earliest trial."""
    return (max if objective.larger_is_better else min)(
        trials, key=lambda trial: trial.mean
    )


def tune(
    learner: Learner,
    data: TrainingData,
    objective: Objective,
    at_once: int = MAX_CONCURRENT_FITS,
) -> TuningResult:
    """Select the best parameter set and refit on all training data. If any fold is empty, use the first set."""
    (result,) = tune_grids(learner, [learner.grid], data, objective, at_once)
    return result


def tune_grids(
    learner: Learner,
    grids: Sequence[Sequence[Params]],
    data: TrainingData,
    objective: Objective,
    at_once: int = MAX_CONCURRENT_FITS,
) -> list[TuningResult]:
    """Tune each grid as in `tune`. Grids are evaluated and refitted together, so a learner can share computation."""
    candidates = [
        params
        for param_grid in grids
        if len(param_grid) > 1 and all(data.fold_sizes)
        for params in param_grid
    ]
    trials = (
        cross_validate(
            replace(learner, grid=candidates), data.splits(), objective, at_once
        )
        if candidates
        else []
    )
    trials_by_grid = [
        [trial for trial in trials if trial.settings in param_grid]
        for param_grid in grids
    ]
    best_params = [
        select_best_trial(group, objective).settings if group else grids[i][0]
        for i, group in enumerate(trials_by_grid)
    ]
    has_rows = any(data.fold_sizes)
    models = (
        learner.fit_each(data.rows, best_params, at_once)
        if has_rows
        else [UntrainedModel()] * len(grids)
    )
    return list(map(TuningResult, models, best_params, trials_by_grid))
