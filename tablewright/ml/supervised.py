"""Model tuning on a task's training set and evaluation on its held-out set."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tablewright.functions.names import bigint
from tablewright.ml import metrics
from tablewright.ml.inspection import extract_weights
from tablewright.ml.learners import (
    REG_PARAMS,
    build_classifiers,
    select_learners,
    build_regressors,
)
from tablewright.ml.metrics import Metric, Objective
from tablewright.ml.one_vs_rest import OneVsRestLearner
from tablewright.ml.preparation import Preparation
from tablewright.ml.stages import ListedValue
from tablewright.ml.tasks import Task
from tablewright.ml.tuning import (
    MAX_CONCURRENT_FITS,
    Learner,
    TuningResult,
    select_best_trial,
    cross_validate,
    grid,
    tune,
    tune_grids,
    with_predictions,
)
from tablewright.runtime.concurrency import run_concurrently
from tablewright.sources.tables import create_literal_table


@dataclass(frozen=True)
class TrainedModels:
    """Tuned models for one task, keyed by name, and their shared preprocessing."""

    task: Task
    preparation: Preparation
    tuned: Mapping[str, TuningResult]

    def model(self, name: str) -> Transformer:
        """Return the fitted model without preprocessing. It expects a `features` column."""
        return self.tuned[name].model

    def pipeline(self, name: str) -> PipelineModel:
        """Return the preprocessing and model as one pipeline that takes raw inputs and can be saved."""
        return self.preparation.pipeline(self.model(name))

    def labeller(self, name: str) -> PipelineModel:
        """Return a classifier's `pipeline` with an extra stage that outputs the class name as `predicted`."""
        label_decoder = ListedValue(
            inputCol="prediction",
            outputCol="predicted",
            values=list(self.task.classes.names),
        )
        return self.preparation.pipeline(self.model(name), label_decoder)

    def scored(self, name: str) -> DataFrame:
        """Return all training and held-out rows with the model's `prediction`."""
        return self.pipeline(name).transform(self.task.rows)

    def held_out_scores(self, **metric_fns: Metric) -> DataFrame:
        """Return one row per `model` with the task's `used_rows` and each metric on the held-out set."""
        return self._scores(self.task.rows.filter("held_out"), metric_fns)

    def errors(self) -> DataFrame:
        """Return one row per regression `model` with its training and test error."""
        is_held_out = col("held_out")
        metric_fns = {
            "test_rows": _restrict_metric(is_held_out, metrics.row_count),
            "train_rmse": _restrict_metric(~is_held_out, metrics.rmse),
            "test_rmse": _restrict_metric(is_held_out, metrics.rmse),
            "test_r2": _restrict_metric(is_held_out, metrics.r_squared),
        }
        return self._scores(self.task.rows, metric_fns)

    def weights(self) -> DataFrame:
        """Return each model's coefficients or feature importances by feature name."""
        class_names = self.task.classes.names if self.task.classes else ()
        features = self.preparation.features
        rows = [
            (name, *weight)
            for name in self.tuned
            for weight in extract_weights(self.model(name), features, class_names)
        ]
        schema = (
            "model string, kind string, class_name string, feature string, value double"
        )
        return create_literal_table(self.task.rows.sparkSession, rows, schema)

    def trials(self) -> DataFrame:
        """Return each trial's hyperparameters as JSON, with its mean cross-validation score."""
        rows = [
            (
                name,
                json.dumps(trial.settings, sort_keys=True),
                trial.mean,
                trial.settings == result.settings,
            )
            for name, result in self.tuned.items()
            for trial in result.trials
        ]
        schema = "model string, settings string, mean_score double, is_best boolean"
        return create_literal_table(self.task.rows.sparkSession, rows, schema)

    def _scores(self, df: DataFrame, metric_fns: Mapping[str, Metric]) -> DataFrame:
        models = {name: self.model(name) for name in self.tuned}
        scores_df = evaluate_models(self.preparation.transform(df), models, metric_fns)
        return scores_df.select(
            "model", bigint(self.task.row_count).alias("used_rows"), *metric_fns
        )


def evaluate_models(
    prepared_df: DataFrame,
    models: Mapping[str, Transformer],
    metric_fns: Mapping[str, Metric],
) -> DataFrame:
    """Return one row of metrics per `model`, computed in a single pass over a task's preprocessed rows."""
    scored_df, predictions = with_predictions(
        prepared_df.select("held_out", "label", "features"), list(models.values())
    )
    label = col("label")
    metric_structs = [
        struct(
            lit(model_name).alias("model"),
            *(fn(label, prediction).alias(name) for name, fn in metric_fns.items())
        )
        for model_name, prediction in zip(models, predictions, strict=True)
    ]
    return scored_df.agg(array(*metric_structs).alias("lines")).select(inline("lines"))


def train(
    task: Task,
    preparation: Preparation,
    learners: Mapping[str, Learner],
    objective: Objective,
) -> TrainedModels:
    """Tune the learners concurrently on one cached copy of the preprocessed training set."""
    parallelism = max(1, min(len(learners), MAX_CONCURRENT_FITS // task.split.folds))
    with task.examples(preparation) as training_data:
        results = run_concurrently(
            task.rows.sparkSession,
            lambda learner: tune(
                learner, training_data, objective, MAX_CONCURRENT_FITS // parallelism
            ),
            learners.values(),
            parallelism,
        )
    return TrainedModels(task, preparation, dict(zip(learners, results, strict=True)))


def train_classifiers(
    task: Task,
    preparation: Preparation,
    names: Sequence[str] = (),
    objective: Objective = metrics.MAXIMIZE_ACCURACY,
) -> TrainedModels:
    """Tune the standard classifiers listed in `names` (default: all)."""
    classifiers = build_classifiers(
        len(preparation.features), task.classes.count, preparation.has_negative
    )
    return train(task, preparation, select_learners(classifiers, names), objective)


def train_regressors(
    task: Task,
    preparation: Preparation,
    names: Sequence[str] = (),
    *,
    thorough: bool = False
) -> TrainedModels:
    """Tune the standard regressors listed in `names` (default: all) to minimize RMSE."""
    return train(
        task,
        preparation,
        select_learners(build_regressors(thorough), names),
        metrics.MINIMIZE_RMSE,
    )


def train_on_subsets(
    task: Task, preparation: Preparation, subsets: Mapping[str, Sequence[str]]
) -> TrainedModels:
    """Tune a one-vs-rest model for accuracy on each named feature subset, sharing passes over the data."""
    subset_indices = [
        [preparation.features.index(feature) for feature in subset]
        for subset in subsets.values()
    ]
    grids = [grid(indices=[indices], regParam=REG_PARAMS) for indices in subset_indices]
    with task.examples(preparation) as training_data:
        results = tune_grids(
            OneVsRestLearner(), grids, training_data, metrics.MAXIMIZE_ACCURACY
        )
    return TrainedModels(task, preparation, dict(zip(subsets, results, strict=True)))


def search_grid(
    task: Task,
    fit_preparation: Callable[[DataFrame], Preparation],
    learner: Learner,
    objective: Objective,
) -> tuple[Preparation, TuningResult]:
    """Tune one learner with preprocessing fitted per fold, then refit both on the full training set.

    `train` shares preprocessing across folds, which is sufficient for model selection. This function takes more
    passes but prevents data leakage from the validation rows into the cross-validation scores.
    """

    def fit_excluding_fold(fold: int | None) -> Preparation:
        return fit_preparation(task.training.filter(~col("fold").eqNullSafe(fold)))

    *fold_preparations, final_preparation = run_concurrently(
        task.rows.sparkSession, fit_excluding_fold, [*range(task.split.folds), None]
    )
    with ExitStack() as stack:
        fold_datasets = [
            stack.enter_context(task.examples(preparation))
            for preparation in fold_preparations
        ]
        splits = [
            training_data.splits()[fold]
            for fold, training_data in enumerate(fold_datasets)
        ]
        trials = (
            cross_validate(learner, splits, objective)
            if all(fold_datasets[0].fold_sizes)
            else []
        )
    best_params = (
        select_best_trial(trials, objective).settings if trials else learner.grid[0]
    )
    with task.examples(final_preparation) as training_data:
        return final_preparation, replace(
            tune(replace(learner, grid=[best_params]), training_data, objective),
            trials=trials,
        )


def positive_probability(scored_df: DataFrame) -> Column:
    """Return the predicted probability of label 1, or null if the classifier had no training rows."""
    if "probability" not in scored_df.columns:
        return lit(None).cast("double")
    return vector_to_array(col("probability"))[1]


def _restrict_metric(condition: Column, metric_fn: Metric) -> Metric:
    return lambda label, prediction: metric_fn(when(condition, label), prediction)
