"""Logistic regression for predicting autistic traits: scoring, hyperparameter tuning and training history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.functions.names import bigint
from tablewright.ml import metrics
from tablewright.ml.categories import Classes
from tablewright.ml.inspection import get_training_history
from tablewright.ml.learners import LOGISTIC_ITERATIONS, REG_PARAMS
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.storage import save_model
from tablewright.ml.supervised import (
    TrainedModels,
    positive_probability,
    search_grid,
    train,
)
from tablewright.ml.tasks import (
    NO_HOLDOUT_SPLIT,
    DEFAULT_SPLIT,
    Split,
    Task,
    build_classification_task,
)
from tablewright.ml.tuning import Learner, grid
from tablewright.operators.missing import filter_complete_rows
from tablewright.plans.screenings.fields import INPUTS, KEY, TABLE, TARGET
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import create_literal_table, load_table

_MODEL = "logistic"


def screening_logistic_scores(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Predict the probability of 'Yes' for each complete screening and report test set metrics."""
    trained_models = _train_untuned(_build_task(spark, data_dir, DEFAULT_SPLIT))
    predictions = trained_models.scored(_MODEL)
    scores = predictions.select(
        KEY,
        col(TARGET).alias("actual"),
        "held_out",
        positive_probability(predictions).alias("p_yes"),
    )
    scores = scores.withColumn(
        "predicted", when(col("p_yes") > 0.5, "Yes").otherwise("No")
    )
    test_scores = scores.filter("held_out")
    report("coefficients", trained_models.weights)
    report(
        "held_out_classes",
        lambda: metrics.classification_report(test_scores, "actual", "predicted"),
    )
    report(
        "held_out_auc",
        lambda: metrics.area_under_roc(test_scores, col("actual") == "Yes", "p_yes"),
    )
    return scores


def logistic_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all complete screenings and return the mean log loss per iteration to check convergence."""
    task = _build_task(spark, data_dir, NO_HOLDOUT_SPLIT)
    history = get_training_history(spark, _train_untuned(task).model(_MODEL))
    return history.select(
        "iteration", bigint(task.row_count).alias("used_rows"), "loss", "is_last"
    )


def logistic_grid_search(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Grid-search `regParam` and `maxIter` by two-fold CV accuracy and save the refitted best model to `model_dir`."""
    task = _build_task(spark, data_dir, NO_HOLDOUT_SPLIT)
    learner = Learner(
        LogisticRegression, grid(regParam=REG_PARAMS, maxIter=LOGISTIC_ITERATIONS)
    )
    preprocessor, result = search_grid(
        task, lambda df: fit_preparation(df, INPUTS), learner, metrics.MAXIMIZE_ACCURACY
    )
    save_model(spark, preprocessor.pipeline(result.model), model_dir)
    trials = create_literal_table(
        spark,
        [
            (*t.settings.values(), *t.scores, t.mean, t.settings == result.settings)
            for t in result.trials
        ],
        "penalty double, max_iterations int, fold1_accuracy double, fold2_accuracy double, mean_accuracy double, "
        "is_best boolean",
    )
    return trials.select(
        *trials.columns[:2],
        bigint(task.row_count).alias("used_rows"),
        *trials.columns[2:]
    )


def _build_task(spark: SparkSession, data_dir: str, split: Split) -> Task:
    screenings = filter_complete_rows(load_table(spark, data_dir, TABLE)).withColumn(
        "has_traits", col(TARGET) == "Yes"
    )
    return build_classification_task(
        screenings, KEY, Classes.of_flag("has_traits"), split
    )


def _train_untuned(task: Task) -> TrainedModels:
    preprocessor = fit_preparation(task.training, INPUTS)
    return train(
        task,
        preprocessor,
        {_MODEL: Learner(LogisticRegression)},
        metrics.MAXIMIZE_ACCURACY,
    )
