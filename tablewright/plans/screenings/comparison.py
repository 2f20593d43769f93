"""Classifier comparison and experiment tracking for screening outcomes."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from tablewright.ml import metrics
from tablewright.ml.inspection import get_model_params
from tablewright.ml.learners import (
    LOGISTIC_ITERATIONS,
    REG_PARAMS,
    build_classifiers,
    select_learners,
)
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.supervised import train, train_classifiers
from tablewright.ml.tasks import Split, build_classification_task
from tablewright.ml.tracking import RunStore
from tablewright.ml.tuning import Learner, grid
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.ordering import is_first
from tablewright.operators.sampling import SPLIT_SEED, is_test_row
from tablewright.plans.screenings.fields import INPUTS, KEY, TABLE, TARGET
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.runtime.workspace import new_scratch_path
from tablewright.sources.tables import load_table


def screening_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = (),
    report: Reporter = store_report,
) -> DataFrame:
    """Tune and refit eight classifiers, or those named in `models`, and return their test accuracy."""
    task = build_classification_task(
        filter_complete_rows(load_table(spark, data_dir, TABLE)), KEY, TARGET
    )
    report("classes", lambda: task.classes.balance(task.rows))
    trained_models = train_classifiers(
        task, fit_preparation(task.training, INPUTS), models
    )
    report("trials", trained_models.trials)
    report("weights", trained_models.weights)
    return trained_models.held_out_scores(
        test_rows=metrics.row_count, correct=metrics.correct, accuracy=metrics.accuracy
    )


def screening_tracked_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = "Experiment-1",
    store_dir: str | None = None,
    seed: int = SPLIT_SEED,
    train_share: float = 0.7,
    models: Sequence[str] = (),
) -> DataFrame:
    """Train nine classifiers, or those named in `models`, as tracked runs and compare their logged results.

    The run store in `store_dir` retains all runs and their fitted models; only runs from this call are returned.
    """
    screenings = filter_complete_rows(load_table(spark, data_dir, TABLE))
    task = build_classification_task(
        screenings, KEY, TARGET, Split(test_share=1 - train_share, seed=seed)
    )
    available_learners = {
        **build_classifiers(len(INPUTS), task.classes.count),
        "logistic": Learner(
            LogisticRegression, grid(regParam=REG_PARAMS, maxIter=LOGISTIC_ITERATIONS)
        ),
        "logistic_plain": Learner(LogisticRegression),
    }
    learners = select_learners(available_learners, models)
    store = RunStore(spark, store_dir)
    with store.record(
        experiment, list(learners), {"seed": str(seed), "train_share": str(train_share)}
    ) as runs:
        trained_models = train(
            task,
            fit_preparation(task.training, INPUTS),
            learners,
            metrics.MAXIMIZE_ACCURACY,
        )
        for score in trained_models.held_out_scores(
            accuracy=metrics.accuracy
        ).collect():
            runs[score.model].params = json.dumps(
                get_model_params(trained_models.model(score.model))
            )
            runs[score.model].metrics["accuracy"] = score.accuracy
            runs[score.model].model = trained_models.labeller(score.model)

    runs_df = (
        store.runs(experiment)
        .filter(col("run_id").isin([run.run_id for run in runs.values()]))
        .selectExpr(
            "name AS model",
            "experiment",
            "CAST(tags.seed AS INT) AS seed",
            "CAST(tags.train_share AS DOUBLE) AS train_share",
            "status",
            "params",
            "metrics.accuracy AS accuracy",
        )
    )
    return runs_df.withColumn(
        "is_best", is_first(runs_df, [desc("accuracy"), col("model")])
    )


def screening_best_run_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = "Experiment-1",
    store_dir: str | None = None,
    record: bool = True,
) -> DataFrame:
    """Classify each screening with complete features, labelled or not, using the best run's model.

    If `record` is true, `screening_tracked_runs` first logs its runs to `store_dir`, which defaults to a new store.
    Otherwise, the best run is selected from those already in the store.
    """
    store_dir = store_dir or new_scratch_path(spark, "runs")
    if record:
        screening_tracked_runs(
            spark, data_dir, experiment=experiment, store_dir=store_dir
        )
    return classify_by_best_run(
        load_table(spark, data_dir, TABLE), store_dir, experiment
    )


def classify_by_best_run(
    screenings: DataFrame, store_dir: str, experiment: str
) -> DataFrame:
    """Apply the saved model from an experiment's most accurate run. `side` holds each row's split in that run."""
    store = RunStore(screenings.sparkSession, store_dir)
    best_run = store.best_run(experiment, "accuracy")
    is_test = is_test_row(
        KEY, 1 - float(best_run.tags["train_share"]), int(best_run.tags["seed"])
    )
    predictions = store.model(best_run.run_id).transform(
        filter_complete_rows(screenings, INPUTS)
    )
    return predictions.select(
        KEY,
        col(TARGET).alias("actual"),
        when(col(TARGET).isNull(), "new")
        .when(is_test, "test")
        .otherwise("train")
        .alias("side"),
        "predicted",
        lit(best_run.name).alias("model"),
        lit(best_run.metrics["accuracy"]).cast("double").alias("accuracy"),
    )
